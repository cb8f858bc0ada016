-- needs: staged
WITH RECURSIVE recipients AS (
    SELECT source.recipient_uei AS uei,
        last(parent_uei ORDER BY action_date, transaction_key) AS parent,
        sum(obligation_amount) AS net
    FROM staged WHERE source.recipient_uei IS NOT NULL GROUP BY 1
), walks(path, following) AS (
    SELECT [uei], parent FROM recipients
    UNION ALL
    SELECT list_append(w.path, w.following), r.parent
    FROM walks w LEFT JOIN recipients r ON r.uei = w.following
    WHERE NOT list_contains(w.path, w.following)
), ends AS (
    SELECT path[1] AS uei, path, path[coalesce(list_position(path, following), -1):] AS top
    FROM walks WHERE following IS NULL OR list_contains(path, following)
)
SELECT uei AS recipient_uei, parent AS direct_parent_uei, list_min(top) AS ultimate_parent_uei,
    (list_position(path, ultimate_parent_uei) - 1)::INTEGER AS depth, len(top) > 1 AS ends_in_loop,
    (sum(net) OVER (PARTITION BY list_min(top)))::DECIMAL(28, 2) AS family_obligation
FROM recipients JOIN ends USING (uei)
