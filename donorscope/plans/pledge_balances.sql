WITH typed AS (SELECT *, lower(regexp_replace(GIFT_TYPE, '^\s+|\s+$', '', 'g')) AS t FROM gift_intake_current)
SELECT CONSTITUENT_ID, coalesce(sum(GIFT_AMOUNT) FILTER (t = 'pledge'), 0) AS pledged,
       coalesce(sum(GIFT_AMOUNT) FILTER (t = 'pledge payment'), 0) AS paid,
       coalesce(sum(CASE WHEN t = 'pledge' THEN GIFT_AMOUNT ELSE -GIFT_AMOUNT END), 0) AS outstanding
FROM typed WHERE CONSTITUENT_ID IS NOT NULL AND t IN ('pledge', 'pledge payment') GROUP BY CONSTITUENT_ID
