WITH cohorts AS (SELECT CONSTITUENT_ID, min(year) AS cohort_year FROM _giving GROUP BY CONSTITUENT_ID)
SELECT cohort_year, year, count(DISTINCT CONSTITUENT_ID) AS donors, sum(GIFT_AMOUNT) AS amount
FROM _giving JOIN cohorts USING (CONSTITUENT_ID) GROUP BY cohort_year, year
