-- needs: staged
WITH RECURSIVE owners AS (
    SELECT reported_parent_name AS name, action_date,
        first(r.supplier_name ORDER BY valid_from DESC, r.supplier_name) AS owner
    FROM supplier_ownership r
    JOIN (SELECT DISTINCT action_date FROM staged)
        ON valid_from <= action_date AND action_date < valid_to
    WHERE r.supplier_name IS NOT NULL GROUP BY 1, 2
), walks(reported_name, action_date, path, looped) AS (
    SELECT DISTINCT reported_name, action_date, [reported_name], false FROM staged
    UNION ALL
    SELECT reported_name, w.action_date,
        if(list_contains(path, owner), path, list_append(path, owner)), list_contains(path, owner)
    FROM walks w JOIN owners o ON o.name = path[-1] AND o.action_date = w.action_date
    WHERE NOT looped AND owner != o.name
), ends AS (
    SELECT reported_name, action_date, arg_max(path[-1], len(path)) AS final_owner,
        (max(len(path)) - 1)::INTEGER AS steps, bool_or(looped) AS ends_in_loop
    FROM walks GROUP BY 1, 2
)
SELECT reported_name, final_owner, steps, ends_in_loop, count(*) AS transactions,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
    min(action_date) AS first_action_date, max(action_date) AS last_action_date
FROM staged JOIN ends USING (reported_name, action_date) GROUP BY 1, 2, 3, 4
