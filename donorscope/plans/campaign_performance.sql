WITH firsts AS (SELECT CONSTITUENT_ID, min(GIFT_DATE) AS first_day FROM gift_intake_current GROUP BY CONSTITUENT_ID)
SELECT CAMPAIGN_CODE, count(*) AS gifts, count(DISTINCT CONSTITUENT_ID) AS donors, sum(GIFT_AMOUNT) AS net_amount,
       avg(GIFT_AMOUNT) FILTER (GIFT_AMOUNT > 0) AS avg_gift,
       count(DISTINCT CONSTITUENT_ID) FILTER (GIFT_DATE = first_day) AS new_donors
FROM gift_intake_current LEFT JOIN firsts USING (CONSTITUENT_ID) WHERE CAMPAIGN_CODE IS NOT NULL GROUP BY CAMPAIGN_CODE
