-- Gifts with more than one raw line, telling double imports from corrections.
SELECT GIFT_ID, count(*) AS lines, count(DISTINCT ENTERED_AT) AS versions,
       min(ENTERED_AT) AS first_entered, max(ENTERED_AT) AS last_entered,
       (count(DISTINCT GIFT_AMOUNT) > 1) OR (count(GIFT_AMOUNT) > 0 AND count(GIFT_AMOUNT) < count(*))
         AS amount_changed
FROM gifts GROUP BY GIFT_ID HAVING count(*) > 1
