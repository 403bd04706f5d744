-- Per constituent: current gift count, latest and earliest gift date, net amount.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS rn
                 FROM gifts) t WHERE rn = 1
)
SELECT CONSTITUENT_ID, count(*) AS TOTAL_GIFTS, max(GIFT_DATE) AS MOST_RECENT_GIFT,
       min(GIFT_DATE) AS FIRST_GIFT, sum(GIFT_AMOUNT) AS TOTAL_GIFT_AMOUNT
FROM cur WHERE CONSTITUENT_ID IS NOT NULL GROUP BY CONSTITUENT_ID
