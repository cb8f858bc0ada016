-- needs: category_monthly_behavior, category_price_exposure
-- Per material row and indicator, the number of material rows that lie strictly lower.
WITH material AS (
    SELECT category_level, category_code, month_start, m.t12m_obligation,
        coalesce(hhi, 0) AS concentration,
        CASE WHEN not_competed_share > 1 THEN 1 WHEN not_competed_share > 0
            THEN not_competed_share ELSE 0 END AS competition,
        coalesce(modifications_per_new_award, 0) AS modifications,
        coalesce(extension_rate, 0) AS extensions,
        coalesce(price_yoy_change, 0) AS price
    FROM category_monthly_metrics m
    JOIN category_monthly_behavior USING (category_level, category_code, month_start)
    JOIN category_price_exposure USING (category_level, category_code, month_start)
    WHERE m.t12m_obligation >= 100000000
)
SELECT category_level, a.category_code, month_start, a.t12m_obligation >= 1000000000 AS is_large,
    greatest(count(*) - 1, 1) AS others,
    count(*) FILTER (b.concentration < a.concentration) AS concentration,
    count(*) FILTER (b.competition < a.competition) AS competition,
    count(*) FILTER (b.modifications < a.modifications) AS modifications,
    count(*) FILTER (b.extensions < a.extensions) AS extensions,
    count(*) FILTER (b.price < a.price) AS price
FROM material a JOIN material b USING (category_level, month_start)
GROUP BY 1, 2, 3, 4
