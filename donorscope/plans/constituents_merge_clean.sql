-- White space is what Unicode calls so; dates in three forms end up in one.
WITH latest AS (
  SELECT CONSTITUENT_ID, max(GIFT_DATE) AS GIFT_DATE FROM gift_intake_current GROUP BY CONSTITUENT_ID
), tidied AS (
  SELECT c.CONSTITUENT_ID, c.TOTAL_GIFTS, c.TOTAL_GIFT_AMOUNT, latest.GIFT_DATE,
         nullif(trim(regexp_replace(NAME, '[\s\x{85}\p{Z}]+', ' ', 'g')), '') AS NAME,
         nullif(trim(regexp_replace(CONSTITUENT_TYPE, '[\s\x{85}\p{Z}]+', ' ', 'g')), '') AS CONSTITUENT_TYPE,
         nullif(upper(trim(regexp_replace(STATE, '[\s\x{85}\p{Z}]+', ' ', 'g'))), '') AS STATE,
         regexp_replace(trim(FIRST_GIFT_DATE), '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2') AS FIRST_TEXT,
         regexp_replace(trim(LAST_GIFT_DATE), '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2') AS LAST_TEXT
  FROM constituents c LEFT JOIN latest USING (CONSTITUENT_ID)
)
SELECT CONSTITUENT_ID, NAME,
       CASE WHEN lower(CONSTITUENT_TYPE) IN ('individual', 'household', 'organization', 'foundation')
            THEN upper(CONSTITUENT_TYPE[1]) || lower(CONSTITUENT_TYPE[2:]) ELSE CONSTITUENT_TYPE END AS CONSTITUENT_TYPE,
       STATE, TOTAL_GIFTS, CASE WHEN NOT isnan(TOTAL_GIFT_AMOUNT) THEN TOTAL_GIFT_AMOUNT END AS TOTAL_GIFT_AMOUNT,
       CASE WHEN regexp_full_match(FIRST_TEXT, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN strftime(try_cast(FIRST_TEXT AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') END AS FIRST_GIFT_DATE,
       CASE WHEN regexp_full_match(LAST_TEXT, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN strftime(try_cast(LAST_TEXT AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') END AS LAST_GIFT_DATE,
       strftime(GIFT_DATE, '%Y-%m-%d') || ' 00:00:00' AS LAST_GIFT_DATE_TRANS
FROM tidied
