-- needs: current_copies
WITH entries AS (
    SELECT DISTINCT *, timezone('UTC', loaded_at)::DATE AS load_date,
        EXISTS (FROM load_log e WHERE e.source_file = l.source_file AND e.loaded_at < l.loaded_at)
            AS again
    FROM load_log l
), stored AS (
    SELECT timezone('UTC', _loaded_at)::DATE AS load_date, count(*) AS n
    FROM contract_transactions GROUP BY 1
), kept AS (
    SELECT timezone('UTC', _loaded_at)::DATE AS load_date, count(*) AS n,
        count(nullif(reasons, '')) AS unusable
    FROM current_copies GROUP BY 1
)
SELECT load_date, count(source_file) AS loads, count(DISTINCT source_file) AS files,
    count(*) FILTER (again) AS reloads, count(*) FILTER (e.rows_loaded = 0) AS empty_loads,
    coalesce(sum(e.rows_read), 0)::BIGINT AS rows_read,
    coalesce(sum(e.rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(e.net_obligation_loaded), 0)::DECIMAL(28, 2) AS net_obligation_loaded,
    coalesce(max(stored.n), 0) AS stored_rows, coalesce(max(kept.n), 0) AS current_copies,
    coalesce(max(unusable), 0) AS quarantined
FROM entries e FULL JOIN stored USING (load_date) LEFT JOIN kept USING (load_date)
GROUP BY load_date
