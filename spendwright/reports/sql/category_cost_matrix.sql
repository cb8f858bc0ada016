-- needs: priced_group_scores
SELECT category_name, month_start,
    bool_or(category_code IN ('14', '15', '16', '17', '18', '28')) AS is_core_product,
    sum(g.t12m_obligation)::DECIMAL(28, 2) AS t12m_obligation,
    avg(hhi) AS group_hhi,
    sum(g.not_competed_share * g.t12m_obligation) / nullif(sum(g.t12m_obligation), 0)
        AS not_competed_share,
    sum(g.cost_escalation_exposure) AS cost_escalation_exposure
FROM priced_group_scores g GROUP BY 1, 2
