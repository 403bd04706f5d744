-- Current gifts that count as giving.
SELECT CONSTITUENT_ID, GIFT_DATE, year(GIFT_DATE) AS year, GIFT_AMOUNT FROM gift_intake_current
WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_DATE IS NOT NULL AND GIFT_AMOUNT > 0
