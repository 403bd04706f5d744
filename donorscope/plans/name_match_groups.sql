WITH keyed AS (SELECT CONSTITUENT_ID, trim(regexp_replace(lower(strip_accents(NAME)), '[\s\x{85}\p{Z}]+', ' ', 'g')) AS name_key,
                      upper(regexp_replace(STATE, '^\s+|\s+$', '', 'g')) AS s
               FROM constituents WHERE NAME IS NOT NULL AND STATE IS NOT NULL)
SELECT CONSTITUENT_ID, min(CONSTITUENT_ID) OVER same AS group_id, count(*) OVER same AS group_size, name_key
FROM keyed WINDOW same AS (PARTITION BY name_key, s) QUALIFY count(*) OVER same > 1
