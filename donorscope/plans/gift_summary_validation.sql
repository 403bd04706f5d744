WITH checked AS (
  SELECT s.CONSTITUENT_ID, unnest([
    CASE WHEN c.CONSTITUENT_ID IS NULL THEN {p: 'unknown_constituent', v: NULL::VARCHAR} END,
    CASE WHEN s.TOTAL_GIFTS IS NULL THEN {p: 'null_count', v: NULL::VARCHAR} END,
    CASE WHEN s.TOTAL_GIFTS < 0 THEN {p: 'negative_count', v: s.TOTAL_GIFTS::VARCHAR} END,
    CASE WHEN MOST_RECENT_GIFT IS NOT NULL AND recent_date IS NULL THEN {p: 'bad_recent_date', v: MOST_RECENT_GIFT} END,
    CASE WHEN FIRST_GIFT IS NOT NULL AND first_date IS NULL THEN {p: 'bad_first_date', v: FIRST_GIFT} END,
    CASE WHEN s.TOTAL_GIFTS > 0 AND recent_date IS NULL THEN {p: 'count_without_date', v: MOST_RECENT_GIFT} END,
    CASE WHEN s.TOTAL_GIFTS = 0 AND recent_date IS NOT NULL THEN {p: 'date_without_count', v: '0'} END,
    CASE WHEN first_date > recent_date THEN {p: 'first_after_recent', v: FIRST_GIFT} END]) AS x
  FROM _parsed_summary s LEFT JOIN constituents c USING (CONSTITUENT_ID)
)
SELECT CONSTITUENT_ID, x.p AS problem, x.v AS value FROM checked WHERE x IS NOT NULL
