SELECT * EXCLUDE (r, f),
       CASE WHEN regexp_full_match(r, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN try_cast(r AS TIMESTAMP) END AS recent_date,
       CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN try_cast(f AS TIMESTAMP) END AS first_date
FROM (SELECT *, regexp_replace(MOST_RECENT_GIFT, '^\s+|\s+$', '', 'g') AS r,
             regexp_replace(FIRST_GIFT, '^\s+|\s+$', '', 'g') AS f FROM gift_summary)
