-- Each constituent's first posted line: smallest ENTERED_AT, then smallest GIFT_ID.
SELECT CONSTITUENT_ID, GIFT_ID, GIFT_DATE, GIFT_AMOUNT, ENTERED_AT
FROM gifts
WHERE CONSTITUENT_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CONSTITUENT_ID ORDER BY ENTERED_AT, GIFT_ID) = 1
