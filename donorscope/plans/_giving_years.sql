SELECT CONSTITUENT_ID, year, sum(GIFT_AMOUNT) AS amount, lag(year) OVER (PARTITION BY CONSTITUENT_ID ORDER BY year) AS before
FROM _giving GROUP BY CONSTITUENT_ID, year
