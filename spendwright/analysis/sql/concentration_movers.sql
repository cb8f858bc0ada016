-- needs: staged
WITH shares AS (
    SELECT psc_group, action_year AS fiscal_year, supplier_name,
        (100 * sum(obligation_amount))::HUGEINT AS cents,
        cents / sum(cents) OVER (PARTITION BY psc_group, action_year) AS part
    FROM staged GROUP BY 1, 2, 3 HAVING cents > 0
), last_year AS (
    SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM shares
), compared AS (
    SELECT psc_group, fiscal_year, supplier_name, coalesce(last_year.part, 0) AS prior_share,
        coalesce(shares.part, 0) AS share,
        round(10000 * (share * share - prior_share * prior_share), 4) AS points
    FROM shares FULL JOIN last_year USING (psc_group, fiscal_year, supplier_name)
)
SELECT psc_group, fiscal_year,
    (row_number() OVER (same_year ORDER BY abs(points) DESC, supplier_name))::INTEGER AS mover_rank,
    supplier_name, prior_share, share, points, round(sum(points) OVER same_year, 4) AS hhi_change
FROM compared
SEMI JOIN shares USING (psc_group, fiscal_year)
SEMI JOIN last_year USING (psc_group, fiscal_year)
WINDOW same_year AS (PARTITION BY psc_group, fiscal_year)
QUALIFY mover_rank <= 3
