SELECT CONSTITUENT_ID, 'profile' AS job, TOTAL_GIFTS, LAST_GIFT_DATE, LAST_GIFT_DATE_TRANS
FROM _parsed WHERE TOTAL_GIFTS > 0 AND trans_date IS NULL AND last_date IS NULL
UNION ALL
SELECT CONSTITUENT_ID, 'master', m.TOTAL_GIFTS, p.LAST_GIFT_DATE, p.LAST_GIFT_DATE_TRANS
FROM rfm_master m JOIN _parsed p USING (CONSTITUENT_ID) WHERE m.TOTAL_GIFTS > 0 AND m.LAST_GIFT_DATE IS NULL
