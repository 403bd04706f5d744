SELECT CONSTITUENT_ID, min(GIFT_DATE) AS first_recurring, max(GIFT_DATE) AS last_recurring,
       count(DISTINCT date_trunc('month', GIFT_DATE)) AS months_given,
       CASE WHEN max(GIFT_DATE) >= DATE '2026-01-01' - 45 THEN 'active' ELSE 'lapsed' END AS status
FROM gift_intake_current
WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_AMOUNT > 0 AND GIFT_DATE <= DATE '2026-01-01'
  AND lower(regexp_replace(GIFT_TYPE, '^\s+|\s+$', '', 'g')) = 'recurring'
GROUP BY CONSTITUENT_ID
