-- needs: fact_price_index
SELECT series_name, month_start, count(*) AS observations, avg(yoy_change) AS mean_yoy_change
FROM fact_price_index GROUP BY 1, 2
