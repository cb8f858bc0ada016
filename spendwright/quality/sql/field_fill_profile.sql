-- needs: current_copies
WITH copies AS (
    SELECT source.* EXCLUDE (_source_file, _loaded_at) FROM current_copies
), frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT copies ON COLUMNS(*) INTO NAME column_name VALUE value)
    WHERE trim(value, ' ') != '' GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM copies) AS transactions,
    coalesce(sum(n), 0)::BIGINT AS filled_count,
    filled_count / nullif((SELECT count(*) FROM copies), 0) AS fill_rate,
    count(value) AS distinct_count, first(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (DESCRIBE contract_transactions) LEFT JOIN frequencies USING (column_name)
WHERE column_name NOT IN ('_source_file', '_loaded_at')
GROUP BY column_name
