-- needs: numbered_actions
SELECT a.transaction_key, a.award_key, a.action_date, earlier.end_date AS previous_end_date,
    a.end_date AS new_end_date, (a.end_date - earlier.end_date)::INTEGER AS moved_days,
    count(*) OVER so_far::INTEGER AS extension_number,
    sum(moved_days) OVER so_far::BIGINT AS total_moved_days
FROM numbered_actions a
JOIN numbered_actions earlier
    ON earlier.award_key = a.award_key AND earlier.action_number = a.action_number - 1
WHERE a.is_modification AND moved_days > 30
WINDOW so_far AS (PARTITION BY a.award_key ORDER BY a.action_number)
