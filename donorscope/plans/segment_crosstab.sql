SELECT p.RFM_Segment AS profile_segment, m.RFM_Segment AS master_segment, count(*) AS constituents
FROM rfm_profile p JOIN rfm_master m USING (CONSTITUENT_ID) GROUP BY 1, 2
