-- needs: window_rows
WITH nets AS (
    SELECT psc_group, month_start, supplier_name,
        (sum(obligation_amount) FILTER (action_month = month_start))::DECIMAL(28, 2)
            AS month_obligation,
        sum(obligation_amount)::DECIMAL(28, 2) AS t12m_obligation
    FROM window_rows GROUP BY 1, 2, 3
)
SELECT *,
    greatest(t12m_obligation, 0) / nullif(sum(greatest(t12m_obligation, 0)) OVER market, 0)
        AS supplier_share,
    (row_number() OVER (market ORDER BY t12m_obligation DESC, supplier_name))::INTEGER
        AS supplier_rank
FROM nets
WINDOW market AS (PARTITION BY psc_group, month_start)
