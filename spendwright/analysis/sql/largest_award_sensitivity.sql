-- needs: category_monthly_metrics
WITH largest AS (
    SELECT psc_group, month_start, award_key,
        sum(obligation_amount)::DECIMAL(28, 2) AS award_obligation
    FROM window_rows GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY psc_group, month_start ORDER BY award_obligation DESC, award_key) = 1
), rest AS (
    SELECT psc_group, month_start, (sum(obligation_amount) * 100)::HUGEINT AS held
    FROM window_rows w JOIN largest USING (psc_group, month_start)
    WHERE w.award_key != largest.award_key
    GROUP BY psc_group, month_start, supplier_name HAVING held > 0
), remeasured AS (
    SELECT psc_group, month_start,
        ((20000 * sum(held * held) // (sum(held) * sum(held)) + 1) // 2)::INTEGER AS hhi_without
    FROM rest GROUP BY 1, 2
), measured AS (
    SELECT category_code AS psc_group, month_start, hhi
    FROM category_monthly_metrics WHERE category_level = 'psc_group'
)
SELECT *, hhi - hhi_without AS hhi_shift, abs(hhi_shift) > 1000 AS is_fragile
FROM largest
JOIN measured USING (psc_group, month_start)
LEFT JOIN remeasured USING (psc_group, month_start)
