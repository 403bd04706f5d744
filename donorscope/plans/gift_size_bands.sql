SELECT CASE WHEN GIFT_AMOUNT IS NULL THEN 'unknown' WHEN GIFT_AMOUNT < 0 THEN 'reversal' WHEN GIFT_AMOUNT = 0 THEN 'zero'
            WHEN GIFT_AMOUNT <= 24.99 THEN 'under_25' WHEN GIFT_AMOUNT <= 99.99 THEN '25_to_99'
            WHEN GIFT_AMOUNT <= 999.99 THEN '100_to_999' WHEN GIFT_AMOUNT <= 9999.99 THEN '1000_to_9999'
            ELSE '10000_plus' END AS band,
       count(*) AS gifts, count(DISTINCT CONSTITUENT_ID) AS donors, sum(GIFT_AMOUNT) AS amount
FROM gift_intake_current GROUP BY 1
