-- Distinct lines (GIFT_ID, ENTERED_AT) and their amount per whole UTC hour of posting.
WITH lines AS (
    SELECT DISTINCT GIFT_ID, ENTERED_AT, GIFT_AMOUNT FROM gifts
), hours AS (
    SELECT CAST(floor(epoch(ENTERED_AT) / 3600) AS BIGINT) AS h, GIFT_AMOUNT FROM lines
)
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(*) AS lines, CAST(sum(GIFT_AMOUNT) AS DECIMAL(28, 2)) AS amount
FROM hours
GROUP BY h
