SELECT CONSTITUENT_ID, year, before AS prior_year, year - before - 1 AS gap_years, amount FROM _giving_years WHERE year - before >= 3
