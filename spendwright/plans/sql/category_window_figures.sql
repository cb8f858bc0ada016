-- needs: category_monthly_metrics, category_monthly_behavior
SELECT category_level, category_code, month_start, month_obligation, t12m_obligation,
    t12m_supplier_count, hhi, t12m_new_awards, t12m_modifications, t12m_extensions
FROM category_monthly_metrics
JOIN category_monthly_behavior USING (category_level, category_code, month_start)
