-- needs: category_risk_scores
SELECT s.*, p.cost_escalation_exposure
FROM category_risk_scores s
JOIN category_price_exposure p USING (category_level, category_code, month_start)
WHERE category_level = 'psc_group'
