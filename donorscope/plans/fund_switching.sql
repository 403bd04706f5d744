WITH funds AS (
  SELECT CONSTITUENT_ID, year(GIFT_DATE) AS year, FUND_CODE,
         row_number() OVER (PARTITION BY CONSTITUENT_ID, year(GIFT_DATE) ORDER BY sum(GIFT_AMOUNT) DESC, FUND_CODE) AS place
  FROM gift_intake_current
  WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_DATE IS NOT NULL AND GIFT_AMOUNT > 0
  GROUP BY CONSTITUENT_ID, year(GIFT_DATE), FUND_CODE
)
SELECT a.FUND_CODE AS from_fund, b.FUND_CODE AS to_fund, count(DISTINCT a.CONSTITUENT_ID) AS donors, count(*) AS switches
FROM funds a JOIN funds b ON a.CONSTITUENT_ID = b.CONSTITUENT_ID AND b.year = a.year + 1
WHERE a.place = 1 AND b.place = 1 AND a.FUND_CODE <> b.FUND_CODE
GROUP BY a.FUND_CODE, b.FUND_CODE
