WITH checked AS (
  SELECT CONSTITUENT_ID, unnest([
    CASE WHEN TOTAL_GIFTS IS NULL THEN {p: 'null_count', v: NULL::VARCHAR} END,
    CASE WHEN TOTAL_GIFTS < 0 THEN {p: 'negative_count', v: TOTAL_GIFTS::VARCHAR} END,
    CASE WHEN TOTAL_GIFT_AMOUNT IS NULL OR isnan(TOTAL_GIFT_AMOUNT) THEN {p: 'missing_amount', v: replace(TOTAL_GIFT_AMOUNT::VARCHAR, 'nan', 'NaN')} END,
    CASE WHEN TOTAL_GIFT_AMOUNT < 0 THEN {p: 'negative_amount', v: TOTAL_GIFT_AMOUNT::VARCHAR} END,
    CASE WHEN FIRST_GIFT_DATE IS NOT NULL AND first_date IS NULL THEN {p: 'bad_first_date', v: FIRST_GIFT_DATE} END,
    CASE WHEN LAST_GIFT_DATE IS NOT NULL AND last_date IS NULL THEN {p: 'bad_last_date', v: LAST_GIFT_DATE} END,
    CASE WHEN LAST_GIFT_DATE_TRANS IS NOT NULL AND trans_date IS NULL THEN {p: 'bad_trans_date', v: LAST_GIFT_DATE_TRANS} END,
    CASE WHEN first_date > last_date THEN {p: 'first_after_last', v: LAST_GIFT_DATE} END,
    CASE WHEN last_date > TIMESTAMP '2026-01-01' THEN {p: 'future_last_date', v: LAST_GIFT_DATE} END]) AS x
  FROM _parsed
)
SELECT CONSTITUENT_ID, x.p AS problem, x.v AS value FROM checked WHERE x IS NOT NULL
