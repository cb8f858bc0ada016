-- needs: category_risk_scores
SELECT month_start, psc_code,
    row_number() OVER (PARTITION BY month_start ORDER BY t12m_obligation DESC, psc_code)::INTEGER
        AS spend_rank,
    psc_description, t12m_obligation, hhi, not_competed_share, extension_rate, risk_score
FROM category_risk_scores
JOIN category_monthly_behavior USING (category_level, category_code, month_start)
JOIN dim_product_service ON psc_code = category_code
WHERE category_level = 'psc' AND priority_tier LIKE '1 %'
