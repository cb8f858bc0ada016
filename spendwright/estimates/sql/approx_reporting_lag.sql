-- needs: staged
WITH lags AS (
    SELECT source.awarding_sub_agency_name AS sub_agency_name, action_year AS fiscal_year,
        count(*) AS transactions,
        count(*) FILTER (first_report_day - action_date > 90) AS over_90_days,
        list_sort(list((first_report_day - action_date)::INTEGER)) AS days
    FROM staged WHERE first_report_day IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (days), days[(50 * transactions + 99) // 100] AS p50_days,
    days[(90 * transactions + 99) // 100] AS p90_days,
    days[(99 * transactions + 99) // 100] AS p99_days
FROM lags
