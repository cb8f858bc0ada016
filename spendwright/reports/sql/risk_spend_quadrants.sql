-- needs: risk_spend_scatter
SELECT p.month_start, p.priority_tier, count(*) AS categories,
    sum(p.t12m_obligation)::DECIMAL(28, 2) AS t12m_obligation,
    sum(p.t12m_obligation) / sum(sum(p.t12m_obligation)) OVER (PARTITION BY p.month_start)
        AS share_of_material,
    avg(p.risk_score) AS mean_risk_score,
    count(*) - count(earlier.psc_code) AS entered
FROM risk_spend_scatter p
LEFT JOIN risk_spend_scatter earlier
    ON earlier.psc_code = p.psc_code AND earlier.priority_tier = p.priority_tier
    AND earlier.month_start = p.month_start - INTERVAL 1 MONTH
GROUP BY 1, 2
