-- needs: priced_group_scores
WITH groups AS (
    SELECT month_start, sum(month_obligation) AS spent, sum(t12m_obligation) AS t12m,
        sum(t12m_obligation) FILTER (concentration_band = 'High') AS concentrated,
        sum(not_competed_share * t12m_obligation) AS uncompeted,
        sum(cost_escalation_exposure) AS exposed
    FROM priced_group_scores GROUP BY month_start
), first_tier AS (
    SELECT month_start, sum(t12m_obligation) AS urgent, count(DISTINCT category_code) AS codes
    FROM category_risk_scores WHERE category_level = 'psc' AND priority_tier LIKE '1 %'
    GROUP BY month_start
)
SELECT month_start, spent::DECIMAL(28, 2) AS total_obligation,
    t12m::DECIMAL(28, 2) AS t12m_obligation,
    concentrated::DECIMAL(28, 2) AS concentrated_obligation,
    concentrated / nullif(t12m, 0) AS concentrated_share,
    uncompeted / nullif(t12m, 0) AS not_competed_share,
    exposed AS cost_escalation_exposure,
    urgent::DECIMAL(28, 2) AS tier1_obligation,
    coalesce(codes, 0) AS tier1_categories,
    urgent / nullif(t12m, 0) AS tier1_share
FROM groups LEFT JOIN first_tier USING (month_start)
