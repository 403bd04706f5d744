WITH months AS (SELECT DISTINCT date_trunc('month', GIFT_DATE) AS m FROM _giving)
SELECT strftime(m, '%Y-%m') AS month, count(DISTINCT CONSTITUENT_ID) FILTER (GIFT_DATE >= m) AS donors_in_month,
       count(DISTINCT CONSTITUENT_ID) AS active_12m, sum(GIFT_AMOUNT) AS amount_12m
FROM months JOIN _giving ON GIFT_DATE >= m - INTERVAL 11 MONTH AND GIFT_DATE < m + INTERVAL 1 MONTH GROUP BY m
