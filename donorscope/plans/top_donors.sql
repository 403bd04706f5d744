WITH net AS (SELECT CONSTITUENT_ID, sum(GIFT_AMOUNT) AS net_amount, count(*) AS gifts
             FROM gift_intake_current WHERE CONSTITUENT_ID IS NOT NULL GROUP BY CONSTITUENT_ID HAVING net_amount IS NOT NULL)
SELECT row_number() OVER (ORDER BY net_amount DESC, CONSTITUENT_ID) AS donor_rank, CONSTITUENT_ID, NAME, net_amount, gifts
FROM net LEFT JOIN constituents USING (CONSTITUENT_ID) ORDER BY donor_rank LIMIT 100
