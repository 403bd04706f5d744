-- One row per gift: its latest-entered line and the number of raw lines.
SELECT GIFT_ID, CONSTITUENT_ID, GIFT_DATE, GIFT_AMOUNT, GIFT_TYPE, FUND_CODE, CAMPAIGN_CODE, MEMO,
       ENTERED_AT, n_lines
FROM (SELECT *, row_number() OVER (PARTITION BY GIFT_ID ORDER BY ENTERED_AT DESC) AS rn,
             count(*) OVER (PARTITION BY GIFT_ID) AS n_lines FROM gifts) t
WHERE rn = 1
