WITH typed AS (SELECT *, lower(regexp_replace(CONSTITUENT_TYPE, '^\s+|\s+$', '', 'g')) AS constituent_type_ FROM rfm_master),
sizes AS (SELECT constituent_type_ AS t, count(*) AS size FROM typed GROUP BY 1)
SELECT constituent_type_ AS constituent_type, RFM_Segment, count(*) AS constituents,
       avg(TOTAL_GIFT_AMOUNT) FILTER (NOT isnan(TOTAL_GIFT_AMOUNT)) AS avg_amount, count(*) / any_value(size) AS share
FROM typed JOIN sizes ON constituent_type_ IS NOT DISTINCT FROM t GROUP BY 1, 2
