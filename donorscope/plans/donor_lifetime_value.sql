SELECT *, net_amount / nullif(active_years, 0) AS per_active_year FROM (
  SELECT CONSTITUENT_ID, count(*) AS gifts, sum(GIFT_AMOUNT) AS net_amount, min(GIFT_DATE) AS first_gift,
         max(GIFT_DATE) AS last_gift, count(DISTINCT year(GIFT_DATE)) FILTER (GIFT_AMOUNT > 0) AS active_years
  FROM gift_intake_current WHERE CONSTITUENT_ID IS NOT NULL GROUP BY CONSTITUENT_ID)
