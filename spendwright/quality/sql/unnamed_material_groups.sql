-- needs: category_monthly_metrics, dim_product_service
SELECT category_code AS psc_group, count(*) AS material_months, min(month_start) AS first_month,
    max(month_start) AS last_month, max(t12m_obligation) AS peak_t12m_obligation
FROM category_monthly_metrics
WHERE category_level = 'psc_group' AND t12m_obligation >= 100000000
    AND category_code IN (
        SELECT psc_group FROM dim_product_service WHERE category_name = 'Unclassified')
GROUP BY category_code
