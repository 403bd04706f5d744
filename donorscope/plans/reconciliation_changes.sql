WITH changes AS (
  SELECT p.CONSTITUENT_ID, 'TOTAL_GIFTS' AS field, p.TOTAL_GIFTS::VARCHAR AS old_value, r.TOTAL_GIFTS::VARCHAR AS new_value
  FROM _parsed p JOIN reconcile_constituents r USING (CONSTITUENT_ID)
  UNION ALL SELECT p.CONSTITUENT_ID, 'LAST_GIFT_DATE', strftime(last_date, '%Y-%m-%d %H:%M:%S'), strftime(r.LAST_GIFT_DATE, '%Y-%m-%d %H:%M:%S')
  FROM _parsed p JOIN reconcile_constituents r USING (CONSTITUENT_ID)
  UNION ALL SELECT p.CONSTITUENT_ID, 'FIRST_GIFT_DATE', strftime(first_date, '%Y-%m-%d %H:%M:%S'), strftime(r.FIRST_GIFT_DATE, '%Y-%m-%d %H:%M:%S')
  FROM _parsed p JOIN reconcile_constituents r USING (CONSTITUENT_ID)
)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value
