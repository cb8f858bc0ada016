-- needs: category_monthly_metrics, report_category_groups
SELECT category_name, month_start, sum(t12m_obligation)::DECIMAL(28, 2) AS t12m_obligation,
    avg(hhi) AS group_hhi
FROM category_monthly_metrics JOIN report_category_groups ON psc_group = category_code
WHERE category_level = 'psc_group' AND is_core_product
GROUP BY 1, 2
