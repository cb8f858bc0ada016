-- needs: contract_risk_summary, category_risk_scores
WITH awards AS (
    SELECT *, (SELECT max(action_month) FROM staged) AS latest_month FROM contract_risk_summary
)
SELECT contract_key, supplier_name, psc_code, latest_end_date, net_obligation,
    is_not_competed OR coalesce(offers_received = 1, false) AS had_one_source,
    hhi, price_yoy_change, priority_tier
FROM awards
LEFT JOIN (
    category_risk_scores
    JOIN category_price_exposure USING (category_level, category_code, month_start)
) ON category_level = 'psc' AND category_code = psc_code AND month_start = latest_month
WHERE net_obligation >= 1000000
    AND date_diff('month', latest_month, latest_end_date) BETWEEN 1 AND 12
