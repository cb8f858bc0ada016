-- needs: staged
SELECT *, row_number() OVER (
    PARTITION BY award_key
    ORDER BY action_date, source.modification_number NULLS LAST, transaction_key) AS action_number
FROM staged
