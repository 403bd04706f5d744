-- Totals per gift date over on-time lines (posted at most 30 days after the gift day
-- ended, dated), the latest on-time line of each gift counting once.
WITH ontime AS (
    SELECT GIFT_ID, CONSTITUENT_ID, GIFT_DATE, GIFT_AMOUNT, ENTERED_AT
    FROM gifts
    WHERE GIFT_DATE IS NOT NULL
      AND epoch(ENTERED_AT) <= (date_diff('day', DATE '1970-01-01', GIFT_DATE) + 31) * 86400.0
), cur AS (
    SELECT * FROM ontime
    QUALIFY row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) = 1
)
SELECT GIFT_DATE, count(*) AS gifts, CAST(sum(GIFT_AMOUNT) AS DECIMAL(28, 2)) AS amount,
       count(DISTINCT CONSTITUENT_ID) AS donors
FROM cur
GROUP BY GIFT_DATE
