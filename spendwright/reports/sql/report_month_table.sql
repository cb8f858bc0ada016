-- needs: dim_date
SELECT DISTINCT month_start, fiscal_year, fiscal_quarter, 'FY' || fiscal_year AS fiscal_year_label,
    strftime(month_start, '%b %Y') AS month_label
FROM dim_date
