-- needs: staged
WITH mapped AS (
    SELECT psc_group, action_year, action_month, obligation_amount, coalesce(
        (SELECT series_id FROM price_index_map m WHERE m.psc_group = s.psc_group),
        (SELECT series_id FROM price_index_map WHERE psc_group = 'DEFAULT')) AS price_series_id
    FROM staged s
), valued AS (
    SELECT *, (
        SELECT arg_max(index_value, observation_date)
            / arg_max(index_value, observation_date)
                FILTER (observation_date <= last_day(action_month))
        FROM price_index WHERE series_id = price_series_id AND index_value > 0) AS rise
    FROM mapped
)
SELECT psc_group, action_year AS fiscal_year, price_series_id,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
    sum(obligation_amount * rise) AS obligation_at_latest_prices,
    sum(if(rise IS NULL, obligation_amount, 0))::DECIMAL(28, 2) AS unpriced_obligation
FROM (SELECT * REPLACE (sum(obligation_amount) AS obligation_amount) FROM valued GROUP BY ALL)
GROUP BY 1, 2, 3
