-- Constituents with count and first/last dates corrected from the gift summary.
WITH s AS (
  SELECT CONSTITUENT_ID, TOTAL_GIFTS AS S_TOTAL,
    CASE WHEN regexp_matches(regexp_replace(MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g'),
                             '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS S_LAST,
    CASE WHEN regexp_matches(regexp_replace(FIRST_GIFT, '^\s+|\s+$', '', 'g'),
                             '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(FIRST_GIFT, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS S_FIRST
  FROM gift_summary
)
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
