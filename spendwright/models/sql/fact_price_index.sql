WITH numbered AS (
    SELECT *, date_trunc('month', observation_date)::DATE AS month_start,
        (index_value::DECIMAL(30, 6) * 1000000)::HUGEINT AS millionths,
        row_number() OVER (PARTITION BY series_id ORDER BY observation_date) AS n
    FROM price_index
)
SELECT series_id, observation_date, series_name, month_start, index_value,
    millionths / nullif((
        SELECT b.millionths FROM numbered b
        WHERE b.series_id = p.series_id AND b.n = p.n - 12), 0) - 1 AS yoy_change,
    millionths / nullif((
        SELECT b.millionths FROM numbered b
        WHERE b.series_id = p.series_id AND b.month_start = p.month_start - INTERVAL 1 YEAR
        ORDER BY b.observation_date DESC LIMIT 1), 0) - 1 AS calendar_yoy_change
FROM numbered p
