-- needs: category_risk_scores
SELECT psc_code, month_start, psc_description, psc_group, month_obligation, s.t12m_obligation, hhi,
    price_yoy_change, risk_score, priority_tier[1]::INTEGER AS priority_rank
FROM category_risk_scores s
JOIN category_price_exposure USING (category_level, category_code, month_start)
JOIN dim_product_service ON psc_code = category_code
WHERE category_level = 'psc'
