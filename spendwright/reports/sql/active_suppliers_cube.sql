-- needs: supplier_monthly_metrics, report_category_groups
WITH labelled AS (
    SELECT 'FY' || year(month_start + INTERVAL 3 MONTH) AS label, category_name AS name,
        supplier_key, net_obligation AS net
    FROM supplier_monthly_metrics JOIN report_category_groups USING (psc_group)
)
SELECT coalesce(label, '(all)') AS fiscal_year_label, coalesce(name, '(all)') AS category_name,
    count(DISTINCT supplier_key) AS suppliers,
    count(DISTINCT supplier_key) FILTER (net > 0) AS active_suppliers,
    sum(net)::DECIMAL(28, 2) AS net_obligation
FROM labelled GROUP BY CUBE (label, name) HAVING count(*) > 0
