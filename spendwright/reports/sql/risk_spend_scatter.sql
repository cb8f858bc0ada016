-- needs: category_risk_scores
SELECT month_start, psc_code, psc_description, risk_score, t12m_obligation, priority_tier
FROM category_risk_scores JOIN dim_product_service ON psc_code = category_code
WHERE category_level = 'psc' AND is_material
