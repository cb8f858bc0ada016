-- needs: staged
WITH awards AS (
    SELECT fiscal_year, scope_basis, award_key, supplier_name, count(*) AS actions,
        sum(obligation_amount) AS net, nullif(sum(least(obligation_amount, 0)), 0) AS returned,
        count(*) - count(nullif(obligation_amount, 0)) AS zeros
    FROM staged GROUP BY ALL
)
SELECT fiscal_year, scope_basis, sum(actions)::BIGINT AS transactions,
    count(DISTINCT award_key) AS contracts, count(DISTINCT supplier_name) AS suppliers,
    sum(net)::DECIMAL(28, 2) AS net_obligation, sum(returned)::DECIMAL(28, 2) AS deobligations,
    sum(zeros)::BIGINT AS zero_dollar_rows
FROM awards GROUP BY ALL
