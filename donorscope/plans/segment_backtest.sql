-- Segments from what was posted before 2025, then the gifts of 2025.
WITH known AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS version
                 FROM gifts WHERE ENTERED_AT < TIMESTAMPTZ '2025-01-01 00:00:00+00')
  WHERE version = 1 AND GIFT_DATE < DATE '2025-01-01' AND CONSTITUENT_ID IS NOT NULL
), givers AS (
  SELECT CONSTITUENT_ID, count(*) AS gifts, sum(GIFT_AMOUNT) AS amount,
         date_diff('day', max(GIFT_DATE), DATE '2025-01-01') AS recency
  FROM known GROUP BY CONSTITUENT_ID
), ranked AS (
  SELECT *, count(*) OVER () AS n, count(amount) OVER () AS n_amounts,
         rank() OVER (ORDER BY recency) AS r_rank, row_number() OVER (ORDER BY gifts, CONSTITUENT_ID) AS f_rank,
         rank() OVER (ORDER BY amount NULLS LAST) AS m_rank
  FROM givers
), scored AS (
  SELECT CONSTITUENT_ID, 6 - greatest(1, ceil(5 * (r_rank - 1) / (n - 1))) AS r,
         greatest(1, ceil(5 * (f_rank - 1) / (n - 1))) AS f,
         CASE WHEN amount IS NULL THEN 0 ELSE greatest(1, ceil(5 * (m_rank - 1) / (n_amounts - 1))) END AS m
  FROM ranked
), outcome AS (
  SELECT CONSTITUENT_ID, sum(GIFT_AMOUNT) AS given FROM gift_intake_current
  WHERE GIFT_AMOUNT > 0 AND year(GIFT_DATE) = 2025 GROUP BY CONSTITUENT_ID
)
SELECT CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 4 THEN 'Potential Loyalists'
            WHEN f >= 4 THEN 'Loyalists' WHEN r >= 4 THEN 'Recent Donors' WHEN m >= 4 THEN 'High Value Donors'
            WHEN r <= 2 THEN 'At-Risk / Lapsed' ELSE 'Other Donors' END AS RFM_Segment,
       count(*) AS constituents, count(given) AS givers, count(given) / count(*) AS response_rate,
       coalesce(sum(given), 0) AS amount
FROM scored LEFT JOIN outcome USING (CONSTITUENT_ID) GROUP BY 1
