SELECT RFM_Segment, count(*) AS count FROM rfm_master GROUP BY RFM_Segment ORDER BY count DESC, RFM_Segment
