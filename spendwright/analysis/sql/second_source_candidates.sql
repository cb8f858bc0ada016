-- needs: category_monthly_metrics, category_groups
WITH holdings AS (
    SELECT month_start, psc_group, psc_code AS held_code, supplier_name,
        sum(obligation_amount) AS net
    FROM window_rows WHERE month(month_start) = 9 GROUP BY 1, 2, 3, 4 HAVING net > 0
)
SELECT year(month_start)::INTEGER AS fiscal_year, category_code AS psc_code,
    (row_number() OVER (
        PARTITION BY month_start, category_code ORDER BY sum(net) DESC, supplier_name))::INTEGER
        AS candidate_rank,
    supplier_name, hhi, count(*) AS related_codes, sum(net)::DECIMAL(28, 2) AS related_obligation
FROM category_monthly_metrics
JOIN category_groups USING (category_level, category_code)
JOIN holdings USING (month_start, psc_group)
WHERE category_level = 'psc' AND t12m_obligation >= 100000000 AND hhi >= 2500
GROUP BY month_start, category_code, supplier_name, hhi
HAVING bool_and(held_code != category_code)
QUALIFY candidate_rank <= 5
