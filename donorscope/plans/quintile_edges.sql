WITH measured AS (
  SELECT 'recency' AS metric, RECENCY::DOUBLE AS v FROM rfm_scores
  UNION ALL SELECT 'frequency_rank', frequency_rank::DOUBLE FROM frequency_rank
  UNION ALL SELECT 'monetary', TOTAL_GIFT_AMOUNT FROM rfm_master
  WHERE R_Score > 0 AND TOTAL_GIFT_AMOUNT IS NOT NULL AND NOT isnan(TOTAL_GIFT_AMOUNT)
), edges AS (SELECT metric, quantile_cont(v, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS e, count(*) AS n_values FROM measured GROUP BY metric)
SELECT metric, k::INT AS k, e[k + 1] AS edge, n_values FROM edges, range(6) AS t(k)
