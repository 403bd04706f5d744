WITH positive AS (SELECT GIFT_ID, CONSTITUENT_ID, GIFT_AMOUNT FROM gift_intake_current
                  WHERE CONSTITUENT_ID IS NOT NULL AND GIFT_AMOUNT > 0),
medians AS (SELECT CONSTITUENT_ID, median(GIFT_AMOUNT::DOUBLE) AS donor_median FROM positive GROUP BY CONSTITUENT_ID HAVING count(*) >= 5),
spreads AS (SELECT CONSTITUENT_ID, any_value(donor_median) AS donor_median, median(abs(GIFT_AMOUNT::DOUBLE - donor_median)) AS donor_mad
            FROM positive JOIN medians USING (CONSTITUENT_ID) GROUP BY CONSTITUENT_ID)
SELECT GIFT_ID, CONSTITUENT_ID, GIFT_AMOUNT, donor_median, donor_mad FROM positive JOIN spreads USING (CONSTITUENT_ID)
WHERE GIFT_AMOUNT::DOUBLE - donor_median > 10 * greatest(donor_mad, 1)
