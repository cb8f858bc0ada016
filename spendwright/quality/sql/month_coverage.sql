-- needs: staged
WITH months AS (
    SELECT agency_code,
        unnest(generate_series(DATE '2017-10-01', DATE '2026-09-01', INTERVAL 1 MONTH))::DATE
            AS first_day
    FROM (SELECT DISTINCT source.awarding_agency_code AS agency_code FROM staged)
    WHERE agency_code IS NOT NULL
)
SELECT agency_code, first_day, last_day(first_day) AS last_day,
    count(transaction_key) AS transactions,
    coalesce(sum(obligation_amount), 0)::DECIMAL(28, 2) AS net_obligation,
    count(*) FILTER (_source_file LIKE 'FY%') AS from_yearly_files, transactions = 0 AS is_gap
FROM months
LEFT JOIN staged ON source.awarding_agency_code = agency_code AND action_month = first_day
GROUP BY 1, 2
