SELECT RFM_Segment, avg(TOTAL_GIFT_AMOUNT) FILTER (NOT isnan(TOTAL_GIFT_AMOUNT)) AS Monetary_Avg, count(*) AS Size,
       RFM_Segment || chr(10) || '(n=' || count(*) || ')' AS Label
FROM rfm_master WHERE RFM_Segment NOT IN ('Non-Donor', 'Other Donors (Date Missing)')
GROUP BY RFM_Segment ORDER BY RFM_Segment
