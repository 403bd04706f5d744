-- Donors per year, retained from the year before, first-time donors, retention rate.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS rn
                 FROM gifts) t WHERE rn = 1
), dy AS (
  SELECT DISTINCT CONSTITUENT_ID, year(GIFT_DATE) AS y FROM cur
  WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_DATE IS NOT NULL AND GIFT_AMOUNT > 0
), f AS (SELECT CONSTITUENT_ID, min(y) AS fy FROM dy GROUP BY CONSTITUENT_ID),
per AS (
  SELECT dy.y AS year, count(*) AS donors,
         count(p.CONSTITUENT_ID) AS retained,
         sum(CASE WHEN f.fy = dy.y THEN 1 ELSE 0 END) AS new_donors
  FROM dy LEFT JOIN dy p ON p.CONSTITUENT_ID = dy.CONSTITUENT_ID AND p.y = dy.y - 1
          JOIN f ON f.CONSTITUENT_ID = dy.CONSTITUENT_ID
  GROUP BY dy.y
)
SELECT CAST(a.year AS INTEGER) AS year, a.donors, a.retained, CAST(a.new_donors AS BIGINT) AS new_donors,
       a.retained / b.donors AS retention_rate
FROM per a LEFT JOIN per b ON b.year = a.year - 1
