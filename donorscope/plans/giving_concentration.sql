WITH net AS (SELECT CONSTITUENT_ID, sum(GIFT_AMOUNT) AS amount FROM gift_intake_current
             WHERE CONSTITUENT_ID IS NOT NULL GROUP BY CONSTITUENT_ID HAVING amount > 0),
ranked AS (SELECT amount, row_number() OVER (ORDER BY amount DESC, CONSTITUENT_ID) AS place, count(*) OVER () AS n,
                  sum(amount) OVER () AS total FROM net)
SELECT p::INT AS top_percent, count(*) AS donors, sum(amount) AS amount, sum(amount)::DOUBLE / any_value(total)::DOUBLE AS share
FROM ranked, unnest([1, 5, 10, 20, 50]) AS t(p) WHERE (place - 1) * 100 < n * p GROUP BY p
