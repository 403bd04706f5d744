SELECT upper(regexp_replace(m.STATE, '^\s+|\s+$', '', 'g')) AS state, RFM_Segment, count(*) AS constituents,
       avg(TOTAL_GIFT_AMOUNT) FILTER (NOT isnan(TOTAL_GIFT_AMOUNT)) AS avg_amount
FROM rfm_master m GROUP BY 1, 2
