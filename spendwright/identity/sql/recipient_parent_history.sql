-- needs: staged
WITH days AS (
    SELECT source.recipient_uei AS recipient_uei, action_date,
        last(source.recipient_parent_uei ORDER BY transaction_key) AS parent_uei,
        count(*) AS actions, sum(obligation_amount) AS net
    FROM staged WHERE source.recipient_uei IS NOT NULL AND source.recipient_parent_uei IS NOT NULL
    GROUP BY 1, 2
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY recipient_uei ORDER BY action_date)
        - row_number() OVER (PARTITION BY recipient_uei, parent_uei ORDER BY action_date) AS island
    FROM days
)
SELECT recipient_uei, (row_number() OVER in_order)::INTEGER AS spell_number, parent_uei,
    min(action_date) AS valid_from, lead(min(action_date)) OVER in_order AS valid_to,
    sum(actions)::BIGINT AS transactions, sum(net)::DECIMAL(28, 2) AS net_obligation
FROM islands GROUP BY recipient_uei, parent_uei, island
WINDOW in_order AS (PARTITION BY recipient_uei ORDER BY min(action_date))
