SELECT CONSTITUENT_ID, floor(epoch(TIMESTAMP '2026-01-01' - LAST_GIFT_DATE) / 86400)::BIGINT AS RECENCY, R_Score, F_Score, M_Score
FROM rfm_master WHERE R_Score > 0
