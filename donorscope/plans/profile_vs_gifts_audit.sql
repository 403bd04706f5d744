WITH given AS (SELECT CONSTITUENT_ID, count(*) AS n, sum(GIFT_AMOUNT) AS amount FROM gift_intake_current GROUP BY CONSTITUENT_ID),
both_sides AS (
  SELECT c.CONSTITUENT_ID, TOTAL_GIFTS AS profile_gifts, coalesce(n, 0) AS gift_count,
         CASE WHEN NOT isnan(TOTAL_GIFT_AMOUNT) THEN TOTAL_GIFT_AMOUNT END AS profile_amount, coalesce(amount, 0) AS gift_amount
  FROM constituents c LEFT JOIN given USING (CONSTITUENT_ID)
), flagged AS (
  SELECT *, profile_gifts IS DISTINCT FROM gift_count AS count_differs,
         round(profile_amount, 2)::DECIMAL(28, 2) IS DISTINCT FROM gift_amount AS amount_differs FROM both_sides
)
SELECT * FROM flagged WHERE count_differs OR amount_differs
