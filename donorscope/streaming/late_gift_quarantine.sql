-- Distinct lines posted more than 30 days after their gift day ended, or undated,
-- with the whole days from gift date to posting date.
SELECT DISTINCT GIFT_ID, CONSTITUENT_ID, GIFT_DATE, GIFT_AMOUNT, GIFT_TYPE, FUND_CODE, CAMPAIGN_CODE,
       MEMO, ENTERED_AT,
       CAST(floor(epoch(ENTERED_AT) / 86400) - date_diff('day', DATE '1970-01-01', GIFT_DATE) AS INTEGER)
           AS lag_days
FROM gifts
WHERE GIFT_DATE IS NULL
   OR epoch(ENTERED_AT) > (date_diff('day', DATE '1970-01-01', GIFT_DATE) + 31) * 86400.0
