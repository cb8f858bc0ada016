-- needs: load_price_index
WITH price_index AS (FROM load_price_index)
SELECT category_code AS psc_group, month_start, month_obligation, s.t12m_obligation, hhi,
    concentration_band, price_yoy_change, cost_escalation_exposure, risk_score, priority_tier,
    priority_tier[1]::INTEGER AS priority_rank
FROM {{category_risk_scores}} s
JOIN {{category_price_exposure}} USING (category_level, category_code, month_start)
WHERE category_level = 'psc_group'
