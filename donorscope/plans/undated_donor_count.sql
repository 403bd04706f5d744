-- Donors each job leaves unscored for want of a usable last gift date.
WITH p AS (
  SELECT c.TOTAL_GIFTS AS pc, s.TOTAL_GIFTS AS sc,
    CASE WHEN regexp_matches(regexp_replace(c.LAST_GIFT_DATE, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(c.LAST_GIFT_DATE, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS last_d,
    CASE WHEN regexp_matches(regexp_replace(c.LAST_GIFT_DATE_TRANS, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(c.LAST_GIFT_DATE_TRANS, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS trans_d,
    CASE WHEN regexp_matches(regexp_replace(s.MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$')
         THEN try_cast(regexp_replace(s.MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS sum_d
  FROM constituents c LEFT JOIN gift_summary s ON c.CONSTITUENT_ID = s.CONSTITUENT_ID
)
SELECT count(*) FILTER (WHERE pc > 0 AND trans_d IS NULL AND last_d IS NULL) AS profile_undated,
       count(*) FILTER (WHERE COALESCE(sc, pc) > 0 AND sum_d IS NULL AND last_d IS NULL) AS master_undated
FROM p
