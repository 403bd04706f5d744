SELECT a.RFM_Score_Sum, count(*) AS constituents,
       (SELECT count(*) FROM rfm_master b WHERE b.RFM_Score_Sum <= a.RFM_Score_Sum) AS cumulative
FROM rfm_master a GROUP BY a.RFM_Score_Sum
