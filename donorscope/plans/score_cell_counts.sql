SELECT R_Score, F_Score, M_Score, count(*) AS constituents,
       avg(TOTAL_GIFT_AMOUNT) FILTER (NOT isnan(TOTAL_GIFT_AMOUNT)) AS avg_amount
FROM rfm_master GROUP BY ALL
