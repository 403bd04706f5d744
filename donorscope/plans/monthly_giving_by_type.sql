WITH types AS (SELECT unnest(['Cash', 'Recurring', 'Pledge Payment', 'Pledge', 'Matching Gift', 'In Kind', 'Stock', 'Soft Credit']) AS gift_type)
SELECT strftime(GIFT_DATE, '%Y-%m') AS month, types.gift_type, count(*) AS gifts, count(DISTINCT CONSTITUENT_ID) AS donors,
       sum(GIFT_AMOUNT) AS amount
FROM gift_intake_current g
LEFT JOIN types ON lower(types.gift_type) = lower(regexp_replace(g.GIFT_TYPE, '^\s+|\s+$', '', 'g'))
WHERE GIFT_DATE IS NOT NULL GROUP BY 1, 2
