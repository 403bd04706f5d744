SELECT CONSTITUENT_ID, TOTAL_GIFTS, row_number() OVER (ORDER BY TOTAL_GIFTS, CONSTITUENT_ID) AS frequency_rank
FROM rfm_master WHERE R_Score > 0
