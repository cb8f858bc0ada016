-- needs: category_monthly_metrics, category_groups, fact_price_index
WITH followed AS (
    SELECT category_level, category_code,
        coalesce(series_id, (SELECT series_id FROM price_index_map WHERE psc_group = 'DEFAULT'))
            AS series
    FROM category_groups LEFT JOIN price_index_map USING (psc_group)
), month_ends AS (
    SELECT * FROM fact_price_index
    QUALIFY observation_date = max(observation_date) OVER (PARTITION BY series_id, month_start)
)
SELECT category_level, category_code, m.month_start, t12m_obligation,
    p.series_id AS price_series_id, p.yoy_change AS price_yoy_change,
    t12m_obligation::DOUBLE * p.yoy_change AS cost_escalation_exposure
FROM category_monthly_metrics m
JOIN followed USING (category_level, category_code)
LEFT JOIN month_ends p ON p.series_id = followed.series AND p.month_start = m.month_start
