-- Per fund: gifts, donors, net and reversed amounts, first and last gift date.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS rn
                 FROM gifts) t WHERE rn = 1
)
SELECT FUND_CODE, count(*) AS gifts, count(DISTINCT CONSTITUENT_ID) AS donors,
       sum(GIFT_AMOUNT) AS net_amount,
       COALESCE(sum(CASE WHEN GIFT_AMOUNT < 0 THEN GIFT_AMOUNT END), 0) AS reversed_amount,
       min(GIFT_DATE) AS first_gift, max(GIFT_DATE) AS last_gift
FROM cur GROUP BY FUND_CODE
