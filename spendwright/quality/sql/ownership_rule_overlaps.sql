-- needs: staged
WITH rules AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY valid_from, valid_to, supplier_name) AS n
    FROM supplier_ownership WHERE supplier_name IS NOT NULL AND valid_from < valid_to
), pairs AS (
    SELECT reported_parent_name, a.supplier_name AS first_supplier,
        b.supplier_name AS second_supplier, greatest(a.valid_from, b.valid_from) AS overlap_from,
        least(a.valid_to, b.valid_to) AS overlap_to, [a.n, b.n] AS pair
    FROM rules a JOIN rules b USING (reported_parent_name)
    WHERE a.n < b.n AND overlap_from < overlap_to
)
SELECT reported_parent_name, first_supplier, second_supplier, overlap_from, overlap_to,
    count(transaction_key) AS transactions,
    coalesce(sum(obligation_amount), 0)::DECIMAL(28, 2) AS net_obligation
FROM pairs LEFT JOIN staged
    ON reported_name = reported_parent_name
    AND action_date >= overlap_from AND action_date < overlap_to
GROUP BY 1, 2, 3, 4, 5, pair
