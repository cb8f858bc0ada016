-- needs: staged
WITH with_nets AS (
    SELECT *, sum(obligation_amount) OVER (PARTITION BY action_year) AS year_net,
        sum(obligation_amount) OVER (PARTITION BY action_year, acquisition_program, supplier_name)
            AS supplier_net
    FROM staged
)
SELECT acquisition_program, action_year AS fiscal_year, count(DISTINCT award_key) AS awards,
    count(DISTINCT supplier_name) AS suppliers,
    sum(obligation_amount)::DECIMAL(28, 2) AS net_obligation,
    net_obligation / nullif(max(year_net), 0) AS share_of_year,
    first(supplier_name ORDER BY supplier_net DESC, supplier_name) AS top_supplier,
    max(supplier_net) / nullif(net_obligation, 0) AS top_supplier_share
FROM with_nets WHERE acquisition_program IS NOT NULL GROUP BY 1, 2
