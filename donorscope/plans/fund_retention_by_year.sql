-- Per fund and year: donors, donors who gave to the same fund the year before,
-- donors new to the fund, and the fund's retention rate.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS rn
                 FROM gifts) t WHERE rn = 1
), dy AS (
  SELECT DISTINCT FUND_CODE, CONSTITUENT_ID, year(GIFT_DATE) AS y FROM cur
  WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_DATE IS NOT NULL AND GIFT_AMOUNT > 0
), f AS (SELECT FUND_CODE, CONSTITUENT_ID, min(y) AS fy FROM dy GROUP BY FUND_CODE, CONSTITUENT_ID),
per AS (
  SELECT dy.FUND_CODE, dy.y AS year, count(*) AS donors,
         count(p.CONSTITUENT_ID) AS retained,
         sum(CASE WHEN f.fy = dy.y THEN 1 ELSE 0 END) AS new_to_fund
  FROM dy LEFT JOIN dy p ON p.FUND_CODE = dy.FUND_CODE AND p.CONSTITUENT_ID = dy.CONSTITUENT_ID
                         AND p.y = dy.y - 1
          JOIN f ON f.FUND_CODE = dy.FUND_CODE AND f.CONSTITUENT_ID = dy.CONSTITUENT_ID
  GROUP BY dy.FUND_CODE, dy.y
)
SELECT a.FUND_CODE, CAST(a.year AS INTEGER) AS year, a.donors, a.retained,
       CAST(a.new_to_fund AS BIGINT) AS new_to_fund, a.retained / b.donors AS retention_rate
FROM per a LEFT JOIN per b ON b.FUND_CODE = a.FUND_CODE AND b.year = a.year - 1
