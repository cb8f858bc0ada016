-- needs: staged
WITH bodies AS MATERIALIZED (
    SELECT *, try_cast(body AS JSON) AS page FROM search_pages
), listed AS (
    SELECT psc_code, fetched_at, page_id, unnest(results) AS result,
        generate_subscripts(results, 1) AS position
    FROM (
        SELECT *, json_extract(page, '$.results[*]') AS results FROM bodies
        WHERE json_type(page, '$.results') = 'ARRAY')
), found AS (
    SELECT psc_code,
        try_cast(regexp_extract(
            result ->> 'Action Date', '^ *(\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)?([+-]\d\d)? *$', 1)
            AS DATE) AS action_date,
        CASE WHEN json_type(result, 'Transaction Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(result ->> 'Transaction Amount' AS DECIMAL(28, 2)) END AS amount
    FROM listed
    WHERE json_type(result, 'internal_id') IN ('BIGINT', 'UBIGINT') AND action_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY result ->> 'internal_id'
        ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
), sides AS (
    SELECT true AS searched, * FROM found
    UNION ALL
    SELECT false, psc_code, action_date, obligation_amount FROM staged s
    WHERE EXISTS (
        FROM search_pages p
        WHERE p.psc_code = s.psc_code AND s.action_date BETWEEN p.start_date AND p.end_date)
)
SELECT psc_code, date_trunc('month', action_date)::DATE AS month_start,
    count(*) FILTER (searched) AS search_count,
    coalesce(sum(amount) FILTER (searched), 0)::DECIMAL(28, 2) AS search_net,
    count(*) FILTER (NOT searched) AS staged_count,
    coalesce(sum(amount) FILTER (NOT searched), 0)::DECIMAL(28, 2) AS staged_net,
    (staged_net - search_net)::DECIMAL(28, 2) AS difference,
    search_count = staged_count AND abs(difference) <= 0.01 AS matches
FROM sides GROUP BY 1, 2
