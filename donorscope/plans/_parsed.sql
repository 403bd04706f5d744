-- Constituents with their dates read from text; text of any other form is no date.
SELECT * EXCLUDE (f, l, t),
       CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN try_cast(f AS TIMESTAMP) END AS first_date,
       CASE WHEN regexp_full_match(l, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN try_cast(l AS TIMESTAMP) END AS last_date,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN try_cast(t AS TIMESTAMP) END AS trans_date
FROM (SELECT *, regexp_replace(FIRST_GIFT_DATE, '^\s+|\s+$', '', 'g') AS f,
             regexp_replace(LAST_GIFT_DATE, '^\s+|\s+$', '', 'g') AS l,
             regexp_replace(LAST_GIFT_DATE_TRANS, '^\s+|\s+$', '', 'g') AS t FROM constituents)
