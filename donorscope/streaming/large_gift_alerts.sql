-- One row per gift with a line of at least 10,000: its earliest-posted such line.
SELECT GIFT_ID, CONSTITUENT_ID, GIFT_DATE, GIFT_AMOUNT, ENTERED_AT
FROM gifts
WHERE GIFT_AMOUNT >= 10000.00
QUALIFY row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT) = 1
