-- Every year looks back to the start of its run: the latest year before which none was given.
WITH runs AS (
  SELECT CONSTITUENT_ID, year, year + 1 - max(CASE WHEN before IS NULL OR before < year - 1 THEN year END)
         OVER (PARTITION BY CONSTITUENT_ID ORDER BY year) AS streak FROM _giving_years
)
SELECT CONSTITUENT_ID, max(streak) AS longest_streak, coalesce(max(streak) FILTER (year = 2025), 0) AS current_streak,
       count(*) AS giving_years
FROM runs GROUP BY CONSTITUENT_ID
