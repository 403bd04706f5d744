-- Donors moving between gift size bands (band of the largest positive gift;
-- 0 = no positive gift) from each giving year to the next.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS rn
                 FROM gifts) t WHERE rn = 1
),
donor_year AS (
  SELECT CONSTITUENT_ID, year(GIFT_DATE) AS yr, max(GIFT_AMOUNT) AS largest,
         sum(CAST(GIFT_AMOUNT AS DOUBLE)) AS amount
  FROM cur WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_DATE IS NOT NULL AND GIFT_AMOUNT > 0
  GROUP BY CONSTITUENT_ID, year(GIFT_DATE)
),
banded AS (
  SELECT *, CASE WHEN largest >= 10000 THEN 5 WHEN largest >= 1000 THEN 4 WHEN largest >= 100 THEN 3
                 WHEN largest >= 25 THEN 2 ELSE 1 END AS band
  FROM donor_year
),
span AS (SELECT min(yr) AS lo, max(yr) AS hi FROM banded),
pairs AS (
  SELECT coalesce(a.yr, b.yr - 1) AS yr, coalesce(a.band, 0) AS from_band, coalesce(b.band, 0) AS to_band,
         coalesce(a.amount, 0) AS amount_from, coalesce(b.amount, 0) AS amount_to
  FROM banded a FULL OUTER JOIN banded b ON a.CONSTITUENT_ID = b.CONSTITUENT_ID AND b.yr = a.yr + 1
)
SELECT yr AS year, yr + 1 AS next_year, from_band, to_band,
       CASE WHEN from_band = 0 THEN 'new' WHEN to_band = 0 THEN 'lapsed' WHEN to_band > from_band THEN 'up'
            WHEN to_band < from_band THEN 'down' ELSE 'same' END AS movement,
       count(*) AS donors, sum(amount_from) AS amount_from, sum(amount_to) AS amount_to
FROM pairs, span
WHERE yr BETWEEN lo AND hi - 1
GROUP BY yr, from_band, to_band
