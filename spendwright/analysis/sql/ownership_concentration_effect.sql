-- needs: staged
WITH holders AS (
    SELECT psc_group, action_year, way, (sum(obligation_amount) * 100)::HUGEINT AS held
    FROM (
        SELECT *, unnest([1, 2, 3]) AS way,
            unnest([parent_uei, reported_name, supplier_name]) AS holder
        FROM staged)
    GROUP BY psc_group, action_year, way, holder HAVING held > 0
), indices AS (
    SELECT psc_group AS g, action_year AS y, way,
        ((20000 * sum(held * held) // (sum(held) * sum(held)) + 1) // 2)::INTEGER AS hhi
    FROM holders GROUP BY 1, 2, 3
), years AS (
    SELECT psc_group, action_year AS fiscal_year,
        sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
        sum(if(supplier_name != reported_name, obligation_amount, 0))::DECIMAL(28, 2)
            AS reassigned_obligation
    FROM staged GROUP BY 1, 2
)
SELECT years.*, max(hhi) FILTER (way = 1) AS hhi_by_uei,
    max(hhi) FILTER (way = 2) AS hhi_by_reported_name,
    max(hhi) FILTER (way = 3) AS hhi_by_supplier,
    hhi_by_supplier - hhi_by_reported_name AS ownership_effect
FROM years LEFT JOIN indices ON g = psc_group AND y = fiscal_year GROUP BY 1, 2, 3, 4
