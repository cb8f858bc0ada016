-- needs: staged
WITH months AS (
    SELECT md5(supplier_name) AS supplier_key, supplier_name, psc_group,
        action_month AS month_start,
        sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
        count(DISTINCT award_key) AS contract_count,
        count(*) FILTER (is_modification) AS modification_count,
        (sum(obligation_amount) FILTER (is_not_competed))::DECIMAL(28, 2) AS not_competed_obligation
    FROM staged GROUP BY 1, 2, 3, 4
)
SELECT m.*, g.net AS group_month_obligation,
    m.net_obligation / nullif(g.net, 0) AS share_of_group_month,
    (SELECT sum(e.net_obligation) FROM months e
        WHERE e.supplier_key = m.supplier_key AND e.psc_group = m.psc_group
            AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11
    )::DECIMAL(28, 2) AS trailing_12m_obligation
FROM months m
JOIN (
    SELECT psc_group, month_start, sum(net_obligation)::DECIMAL(28, 2) AS net
    FROM months GROUP BY 1, 2) g USING (psc_group, month_start)
