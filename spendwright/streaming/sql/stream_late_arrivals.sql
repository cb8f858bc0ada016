-- needs: typed_copies
WITH seen AS (
    SELECT DISTINCT transaction_key, _source_file, _loaded_at,
        coalesce(last_modified_at, '-infinity') AS version,
        first_report_day - action_date > 90 AS is_late
    FROM typed_copies
), judged AS (
    SELECT *, (
        SELECT max(e.version) FROM seen e
        WHERE e.transaction_key = s.transaction_key
            AND (e._loaded_at, e._source_file) < (s._loaded_at, s._source_file)) AS known
    FROM seen s
)
SELECT _source_file, _loaded_at, count(*) - count(known) AS new_rows,
    count(*) FILTER (version > known) AS corrected_rows,
    count(*) FILTER (version = known) AS unchanged_rows,
    count(*) FILTER (version < known) AS stale_rows,
    count(*) FILTER (known IS NULL AND is_late) AS late_rows
FROM judged GROUP BY 1, 2
