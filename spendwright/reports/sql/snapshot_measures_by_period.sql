-- needs: category_monthly_metrics
WITH dated AS (
    SELECT *, unnest([
        strftime(month_start, '%Y-%m'), 'FY' || year(shifted) || '-Q' || quarter(shifted),
        'FY' || year(shifted), '(all)']) AS period
    FROM (SELECT *, month_start + INTERVAL 3 MONTH AS shifted FROM category_monthly_metrics)
    WHERE category_level = 'psc_group'
), periods AS (
    SELECT period, count(DISTINCT month_start) AS month_count FROM dated GROUP BY period
)
SELECT period, coalesce(category_code, '(all)') AS psc_group, month_count,
    sum(month_obligation)::DECIMAL(28, 2) AS total_obligation,
    if(month_count = 1, sum(t12m_obligation), NULL)::DECIMAL(28, 2) AS t12m_obligation,
    if(month_count = 1, avg(hhi), NULL) AS group_hhi
FROM dated JOIN periods USING (period)
GROUP BY period, month_count, ROLLUP (category_code)
