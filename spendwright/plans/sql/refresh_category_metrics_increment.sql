-- needs: category_window_figures
WITH earlier AS (
    FROM contract_transactions WHERE _loaded_at < TIMESTAMPTZ '2026-09-01 00:00:00+00'
), stored AS (
    WITH contract_transactions AS (FROM earlier) FROM {{category_window_figures}}
)
SELECT *, true AS changed FROM (FROM category_window_figures EXCEPT FROM stored)
UNION ALL
SELECT *, false FROM (FROM category_window_figures INTERSECT FROM stored)
