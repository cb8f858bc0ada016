WITH split_files AS (
    SELECT *, list_filter(regexp_split_to_array(content, '[\r\n]'), lambda l: trim(l, ' ') != '')
        AS lines
    FROM price_downloads
), cells AS (
    SELECT download_id, series_id, series_name, fetched_at, n,
        try_cast(regexp_extract(
            split_part(line, ',', 1), '^ *(\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)?([+-]\d\d)? *$', 1)
            AS DATE) AS observation_date,
        try_cast(nullif(regexp_extract(
            split_part(line, ',', 2), '^ *([+-]?\d{1,15}(\.\d+)?) *$', 1), '')
            AS DECIMAL(18, 6)) AS index_value
    FROM (
        SELECT *, replace(unnest(lines), '"', '') AS line, generate_subscripts(lines, 1) AS n
        FROM split_files)
    WHERE n > 1
), chosen AS (
    SELECT max(fetched_at) AS fetched_at FROM (
        SELECT fetched_at FROM split_files
        EXCEPT SELECT fetched_at FROM split_files WHERE len(split(lines[1], ',')) IS DISTINCT FROM 2
        EXCEPT SELECT fetched_at FROM cells WHERE observation_date IS NULL)
)
SELECT series_id, observation_date, index_value, series_name, fetched_at AS _loaded_at
FROM cells JOIN chosen USING (fetched_at) WHERE index_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date ORDER BY download_id DESC, n DESC) = 1
UNION ALL
SELECT * FROM price_index WHERE (SELECT fetched_at FROM chosen) IS NULL
