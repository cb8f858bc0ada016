-- needs: window_rows
SELECT selection AS psc_group, month_start, count(*) AS transactions,
    count(DISTINCT award_key) AS awards, count(DISTINCT supplier_name) AS suppliers
FROM (SELECT *, unnest([psc_group, '(all)']) AS selection FROM window_rows) GROUP BY 1, 2
