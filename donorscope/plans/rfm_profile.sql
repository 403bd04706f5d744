-- Scored from the constituents' own counts and dates, the transaction date first.
WITH donors AS (
  SELECT CONSTITUENT_ID, TOTAL_GIFTS, CASE WHEN NOT isnan(TOTAL_GIFT_AMOUNT) THEN TOTAL_GIFT_AMOUNT END AS amount,
         floor(epoch(TIMESTAMP '2026-01-01' - coalesce(trans_date, last_date)) / 86400) AS recency
  FROM _parsed WHERE TOTAL_GIFTS > 0 AND coalesce(trans_date, last_date) IS NOT NULL
), ranked AS (
  SELECT *, count(*) OVER () AS n, count(amount) OVER () AS n_amounts, rank() OVER (ORDER BY recency) AS r,
         row_number() OVER (ORDER BY TOTAL_GIFTS, CONSTITUENT_ID) AS f, rank() OVER (ORDER BY amount NULLS LAST) AS m
  FROM donors
), scores AS (
  SELECT CONSTITUENT_ID, 6 - greatest(1, ceil(5 * (r - 1) / (n - 1))) AS r, greatest(1, ceil(5 * (f - 1) / (n - 1))) AS f,
         CASE WHEN amount IS NOT NULL THEN greatest(1, ceil(5 * (m - 1) / (n_amounts - 1))) END AS m
  FROM ranked
), filled AS (
  SELECT p.*, coalesce(r, 0)::INT AS r, coalesce(f, 0)::INT AS f, coalesce(m, 0)::INT AS m
  FROM _parsed p LEFT JOIN scores USING (CONSTITUENT_ID)
)
SELECT CONSTITUENT_ID, NAME, CONSTITUENT_TYPE, STATE, TOTAL_GIFTS, TOTAL_GIFT_AMOUNT, FIRST_GIFT_DATE,
       last_date AS LAST_GIFT_DATE, trans_date AS LAST_GIFT_DATE_TRANS, r AS R_Score, f AS F_Score, m AS M_Score,
       r + f + m AS RFM_Score_Sum,
       CASE WHEN TOTAL_GIFTS = 0 THEN 'Non-Donor' WHEN r = 0 THEN 'Other Donors'
            WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 4 THEN 'Potential Loyalists'
            WHEN f >= 4 THEN 'Loyalists' WHEN r >= 4 THEN 'Recent Donors' WHEN m >= 4 THEN 'High Value Donors'
            WHEN r <= 2 THEN 'At-Risk / Lapsed' ELSE 'Other Donors' END AS RFM_Segment
FROM filled
