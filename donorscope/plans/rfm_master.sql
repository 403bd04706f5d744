-- Master table: constituents corrected from the gift summary, then scored with
-- rank-based quintile bins and labelled. as_of = 2026-01-01 00:00:00.
WITH s AS (
  SELECT CONSTITUENT_ID, TOTAL_GIFTS AS S_TOTAL,
    CASE WHEN regexp_matches(regexp_replace(MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g'),
                             '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS S_LAST,
    CASE WHEN regexp_matches(regexp_replace(FIRST_GIFT, '^\s+|\s+$', '', 'g'),
                             '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(FIRST_GIFT, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS S_FIRST
  FROM gift_summary
), rec AS (
  SELECT c.CONSTITUENT_ID, c.NAME, c.CONSTITUENT_TYPE, c.STATE,
    COALESCE(s.S_TOTAL, c.TOTAL_GIFTS) AS TOTAL_GIFTS, c.TOTAL_GIFT_AMOUNT,
    COALESCE(s.S_FIRST,
      CASE WHEN regexp_matches(regexp_replace(c.FIRST_GIFT_DATE, '^\s+|\s+$', '', 'g'),
                               '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
           THEN try_cast(regexp_replace(c.FIRST_GIFT_DATE, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END) AS FIRST_GIFT_DATE,
    COALESCE(s.S_LAST,
      CASE WHEN regexp_matches(regexp_replace(c.LAST_GIFT_DATE, '^\s+|\s+$', '', 'g'),
                               '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
           THEN try_cast(regexp_replace(c.LAST_GIFT_DATE, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END) AS LAST_GIFT_DATE,
    c.LAST_GIFT_DATE_TRANS
  FROM constituents c LEFT JOIN s ON c.CONSTITUENT_ID = s.CONSTITUENT_ID
), pop AS (
  SELECT CONSTITUENT_ID, TOTAL_GIFTS, TOTAL_GIFT_AMOUNT,
    CAST(floor(date_diff('microsecond', LAST_GIFT_DATE, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS BIGINT) AS RECENCY
  FROM rec WHERE TOTAL_GIFTS > 0 AND LAST_GIFT_DATE IS NOT NULL
), rf AS (
  SELECT CONSTITUENT_ID, count(*) OVER () AS n,
    rank() OVER (ORDER BY RECENCY) AS r_rank,
    row_number() OVER (ORDER BY TOTAL_GIFTS, CONSTITUENT_ID) AS f_rn
  FROM pop
), m AS (
  SELECT CONSTITUENT_ID, count(*) OVER () AS n_m,
    rank() OVER (ORDER BY TOTAL_GIFT_AMOUNT) AS m_rank
  FROM pop WHERE TOTAL_GIFT_AMOUNT IS NOT NULL AND NOT isnan(TOTAL_GIFT_AMOUNT)
), scores AS (
  SELECT rf.CONSTITUENT_ID,
    6 - greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) AS R,
    greatest(1, (5 * (f_rn - 1) + n - 2) // (n - 1)) AS F,
    CASE WHEN m_rank IS NULL THEN 0 ELSE greatest(1, (5 * (m_rank - 1) + n_m - 2) // (n_m - 1)) END AS M
  FROM rf LEFT JOIN m ON rf.CONSTITUENT_ID = m.CONSTITUENT_ID
), out AS (
  SELECT rec.*, CAST(COALESCE(R, 0) AS INTEGER) AS R_Score, CAST(COALESCE(F, 0) AS INTEGER) AS F_Score,
    CAST(COALESCE(M, 0) AS INTEGER) AS M_Score
  FROM rec LEFT JOIN scores ON rec.CONSTITUENT_ID = scores.CONSTITUENT_ID
)
SELECT *, CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score_Sum,
  CASE WHEN TOTAL_GIFTS = 0 THEN 'Non-Donor'
       WHEN R_Score = 0 THEN 'Other Donors (Date Missing)'
       WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
       WHEN R_Score >= 4 AND F_Score >= 4 THEN 'Potential Loyalists'
       WHEN F_Score >= 4 THEN 'Loyalists'
       WHEN R_Score >= 4 THEN 'Recent Donors'
       WHEN M_Score >= 4 THEN 'High Value Donors'
       WHEN R_Score <= 2 THEN 'At-Risk / Lapsed'
       ELSE 'Other Donors' END AS RFM_Segment
FROM out
