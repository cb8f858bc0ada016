-- needs: indicator_ranks, dim_product_service
WITH scored AS (
    SELECT category_level, category_code, month_start, is_large,
        20 * (concentration + competition + modifications + extensions + price) / others AS score
    FROM indicator_ranks
), named AS (
    SELECT DISTINCT category_level, category_code, category_name
    FROM category_groups JOIN dim_product_service USING (psc_group)
)
SELECT category_level, category_code, month_start, category_name, month_obligation,
    t12m_obligation, t12m_supplier_count, hhi, top4_share, top_supplier_share,
    CASE WHEN m.not_competed_share > 1 THEN 1 WHEN m.not_competed_share > 0
        THEN m.not_competed_share ELSE 0 END AS not_competed_share,
    score IS NOT NULL AS is_material,
    CASE WHEN hhi < 1500 THEN 'Low' WHEN hhi < 2500 THEN 'Moderate' WHEN hhi >= 2500 THEN 'High' END
        AS concentration_band,
    round_even(score, 0)::INTEGER AS risk_score,
    CASE WHEN is_large AND score >= 50 THEN '1 Act first: large and high score'
        WHEN is_large AND score < 50 THEN '2 Watch: large, lower score'
        WHEN NOT is_large AND score >= 50 THEN '3 Review: smaller, high score'
        WHEN NOT is_large AND score < 50 THEN '4 Monitor' END AS priority_tier,
    t12m_obligation / nullif(sum(t12m_obligation) OVER same_month, 0) AS share_of_total_obligation
FROM category_monthly_metrics m
JOIN named USING (category_level, category_code)
LEFT JOIN scored USING (category_level, category_code, month_start)
WINDOW same_month AS (PARTITION BY category_level, month_start)
