WITH entries AS (
    SELECT *, try_cast(source_file[3:6] AS INTEGER) AS fiscal_year FROM load_log
    WHERE regexp_full_match(source_file, 'FY\d{4}_\d+_Contracts_Full_\d+\.zip')
    QUALIFY row_number() OVER (
        PARTITION BY split(source_file, '_')[1:2] ORDER BY source_file DESC, loaded_at DESC) = 1
)
SELECT fiscal_year::INTEGER AS fiscal_year, count(source_file) AS files,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(net_obligation_loaded), 0)::DECIMAL(28, 2) AS net_obligation,
    max(loaded_at) AS last_loaded_at
FROM generate_series(2018, 2026) years(fiscal_year) LEFT JOIN entries USING (fiscal_year)
GROUP BY 1
