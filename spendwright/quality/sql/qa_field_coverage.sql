-- needs: staged
SELECT fiscal_year, count(*) AS transactions,
    1 - count(nullif(extent_competed, 'NOT REPORTED')) / transactions
        AS competition_not_reported_share,
    1 - count(offers_received) / transactions AS offers_missing_share,
    CASE WHEN sum(obligation_amount) != 0 THEN
        sum(if(acquisition_program IS NULL, NULL, obligation_amount)) / sum(obligation_amount)
    END AS program_named_dollar_share
FROM staged GROUP BY fiscal_year
