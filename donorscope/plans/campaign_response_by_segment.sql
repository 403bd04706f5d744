SELECT CAMPAIGN_CODE, coalesce(RFM_Segment, 'Unmatched') AS RFM_Segment, count(*) AS gifts,
       count(DISTINCT CONSTITUENT_ID) AS donors, sum(GIFT_AMOUNT) AS net_amount
FROM gift_intake_current LEFT JOIN rfm_master USING (CONSTITUENT_ID) WHERE CAMPAIGN_CODE IS NOT NULL GROUP BY 1, 2
