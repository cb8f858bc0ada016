-- needs: priced_group_scores, supplier_monthly_metrics, contract_risk_summary, report_month_table
WITH chosen_months AS (
    SELECT month_start, month_label AS label FROM report_month_table
    WHERE fiscal_year_label IN ('FY2024', 'FY2025')
), chosen_codes AS (
    SELECT psc_code, psc_group, category_name AS category FROM dim_product_service
    WHERE is_core_product
), chosen_groups AS (
    SELECT DISTINCT psc_group, category FROM chosen_codes
), groups AS (
    SELECT coalesce(label, '(all)') AS month_label, coalesce(category, '(all)') AS category_name,
        '(all)' AS supplier_name, sum(month_obligation) AS spent, sum(t12m_obligation) AS t12m,
        sum(t12m_obligation) FILTER (concentration_band = 'High') AS concentrated,
        sum(not_competed_share * t12m_obligation) AS uncompeted,
        sum(cost_escalation_exposure) AS exposed, avg(hhi) AS mean_hhi,
        label IS NOT NULL OR (SELECT count(*) FROM chosen_months) = 1 AS single
    FROM priced_group_scores s JOIN chosen_months USING (month_start)
    JOIN chosen_groups g ON g.psc_group = s.category_code
    GROUP BY CUBE (label, category) HAVING count(*) > 0
), first_tier AS (
    SELECT coalesce(label, '(all)') AS month_label, coalesce(category, '(all)') AS category_name,
        '(all)' AS supplier_name, sum(t12m_obligation) AS urgent, count(*) AS codes
    FROM category_risk_scores JOIN chosen_months USING (month_start)
    JOIN chosen_codes ON psc_code = category_code
    WHERE category_level = 'psc' AND priority_tier LIKE '1 %'
    GROUP BY CUBE (label, category)
), suppliers AS (
    SELECT coalesce(label, '(all)') AS month_label, coalesce(category, '(all)') AS category_name,
        coalesce(m.supplier_name, '(all)') AS supplier_name, sum(net_obligation) AS net,
        coalesce(sum(not_competed_obligation), 0) AS sole, sum(modification_count) AS changes,
        count(DISTINCT supplier_key) FILTER (net_obligation > 0) AS active
    FROM supplier_monthly_metrics m JOIN chosen_months USING (month_start)
    JOIN chosen_groups USING (psc_group)
    GROUP BY CUBE (label, category, m.supplier_name) HAVING count(*) > 0
), awards AS (
    SELECT coalesce(category, '(all)') AS category_name, '(all)' AS supplier_name,
        sum(net_obligation) AS worth, count(*) AS listed
    FROM contract_risk_summary JOIN chosen_codes USING (psc_code)
    WHERE abs(net_obligation) >= 1000000 GROUP BY ROLLUP (category)
)
SELECT month_label, category_name, supplier_name, spent::DECIMAL(28, 2) AS total_obligation,
    if(single, t12m, NULL)::DECIMAL(28, 2) AS t12m_obligation,
    if(single, concentrated, NULL)::DECIMAL(28, 2) AS concentrated_obligation,
    concentrated / nullif(t12m_obligation, 0) AS concentrated_share,
    uncompeted / nullif(t12m_obligation, 0) AS not_competed_share,
    if(single, exposed, NULL) AS cost_escalation_exposure,
    if(single, urgent, NULL)::DECIMAL(28, 2) AS tier1_obligation,
    if(single, coalesce(codes, 0), NULL) AS tier1_categories,
    urgent / nullif(t12m_obligation, 0) AS tier1_share,
    if(single, mean_hhi, NULL) AS group_hhi,
    net::DECIMAL(28, 2) AS supplier_obligation,
    net / nullif(max(if(supplier_name = '(all)', net, NULL)) OVER market, 0) AS supplier_share,
    sole / nullif(net, 0) AS supplier_not_competed_share,
    coalesce(changes, 0)::BIGINT AS supplier_modifications,
    coalesce(active, 0) AS active_suppliers,
    worth::DECIMAL(28, 2) AS contract_value,
    if(supplier_name = '(all)', coalesce(listed, 0), NULL) AS contract_count
FROM suppliers FULL JOIN groups USING (month_label, category_name, supplier_name)
LEFT JOIN first_tier USING (month_label, category_name, supplier_name)
LEFT JOIN awards USING (category_name, supplier_name)
WINDOW market AS (PARTITION BY month_label, category_name)
