-- needs: numbered_actions, readable_values
WITH actions AS (
    SELECT a.award_key, a.action_number, a.obligation_amount, total.as_amount AS running_total
    FROM numbered_actions a
    LEFT JOIN readable_values total ON total.raw = a.source.total_dollars_obligated
), awards AS (
    SELECT award_key, count(*) AS actions, sum(obligation_amount)::DECIMAL(28, 2) AS net
    FROM actions GROUP BY award_key
)
SELECT t.award_key AS contract_key, t.actions AS action_count, t.net AS net_obligation,
    (f.running_total::DECIMAL(28, 2) - f.obligation_amount)::DECIMAL(28, 2) AS opening_obligation,
    l.running_total AS reported_total,
    (reported_total - opening_obligation - t.net)::DECIMAL(28, 2) AS unexplained,
    CASE WHEN unexplained IS NULL THEN 'unknown' WHEN abs(unexplained) > 0.01 THEN 'mismatch'
        WHEN abs(opening_obligation) > 0.01 THEN 'starts earlier' ELSE 'complete' END AS status
FROM awards t
JOIN actions f ON f.award_key = t.award_key AND f.action_number = 1
JOIN actions l ON l.award_key = t.award_key AND l.action_number = t.actions
