-- needs: category_risk_scores
WITH exposed AS (
    SELECT year(month_start) AS action_year, category_code AS psc_code,
        row_number() OVER (
            PARTITION BY month_start ORDER BY priority_tier, t12m_obligation DESC, category_code)
            AS place
    FROM category_risk_scores
    WHERE category_level = 'psc' AND is_material AND month(month_start) = 9
)
SELECT transaction_key, s.action_year AS fiscal_year, place::INTEGER AS exposure_rank, psc_code,
    award_key, supplier_name, action_date, obligation_amount, _source_file,
    (SELECT count(DISTINCT t._source_file) FROM contract_transactions t
        WHERE t.contract_transaction_unique_key = s.transaction_key) AS files,
    source.usaspending_permalink AS permalink
FROM staged s JOIN exposed USING (action_year, psc_code) WHERE place <= 5
