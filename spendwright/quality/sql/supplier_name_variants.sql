-- needs: staged
SELECT parent_uei, count(DISTINCT uei) AS recipient_ueis,
    count(DISTINCT recipient_name) AS recipient_names,
    count(DISTINCT reported_name) AS reported_names,
    count(DISTINCT supplier_name) AS supplier_names,
    count(DISTINCT uei) FILTER (raw_names > 1) AS ueis_with_several_raw_names,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation
FROM (
    SELECT * EXCLUDE (source), source.recipient_uei AS uei,
        count(DISTINCT source.recipient_name_raw)
            OVER (PARTITION BY parent_uei, source.recipient_uei) AS raw_names
    FROM staged)
GROUP BY parent_uei
