-- needs: staged
SELECT d::DATE AS date_key,
    date_trunc('month', d)::DATE AS month_start,
    year(d)::INTEGER AS calendar_year,
    month(d)::INTEGER AS calendar_month,
    (year(d) + (month(d) >= 10)::INTEGER)::INTEGER AS fiscal_year,
    ((month(d) + 2) % 12 // 3 + 1)::INTEGER AS fiscal_quarter
FROM (
    SELECT unnest(generate_series(DATE '2017-10-01', last_day(max(action_date)), INTERVAL 1 DAY)) d
    FROM staged)
