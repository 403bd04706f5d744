SELECT CONSTITUENT_ID, p.RFM_Segment AS profile_segment, m.RFM_Segment AS master_segment,
       p.RFM_Score_Sum AS profile_sum, m.RFM_Score_Sum AS master_sum
FROM rfm_profile p JOIN rfm_master m USING (CONSTITUENT_ID) WHERE p.RFM_Segment <> m.RFM_Segment
