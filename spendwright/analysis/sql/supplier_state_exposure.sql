-- needs: staged
WITH at_levels AS (
    SELECT unnest(['place', 'group', 'supplier']) AS level, supplier_name,
        unnest([psc_group, psc_group]) AS psc_group,
        unnest([source.primary_place_of_performance_country_code]) AS country_code,
        unnest([source.primary_place_of_performance_state_code]) AS state_code,
        obligation_amount, sum(obligation_amount) OVER (PARTITION BY supplier_name) AS in_all
    FROM staged
)
SELECT level, supplier_name, psc_group, country_code, state_code, count(*) AS transactions,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
    net_obligation / nullif(max(in_all), 0) AS share_of_supplier
FROM at_levels GROUP BY 1, 2, 3, 4, 5
