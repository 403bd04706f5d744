WITH lines AS (SELECT DISTINCT GIFT_ID, ENTERED_AT, strftime(GIFT_DATE, '%Y-%m') AS month,
                      date_diff('day', GIFT_DATE, (ENTERED_AT AT TIME ZONE 'UTC')::DATE) AS lag
               FROM gifts WHERE GIFT_DATE IS NOT NULL)
SELECT month, count(*) AS lines, quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.9) AS p90_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 30) AS late_lines
FROM lines GROUP BY month
