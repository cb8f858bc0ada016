-- needs: dim_date, dim_agency, dim_location, contract_risk_summary, category_risk_scores
-- needs: ownership_rule_overlaps, unnamed_material_groups, reconcile_marts_to_fact
WITH dimension_keys AS (
    SELECT 'date_key' AS name, date_key::VARCHAR AS value FROM dim_date
    UNION ALL SELECT 'supplier_key', supplier_key FROM dim_supplier
    UNION ALL SELECT 'psc_key', psc_key FROM dim_product_service
    UNION ALL SELECT 'agency_key', agency_key FROM dim_agency
    UNION ALL SELECT 'location_key', location_key FROM dim_location
    UNION ALL SELECT 'contract_key', contract_key FROM dim_contract
), key_names AS (
    SELECT unnest(
        ['date_key', 'supplier_key', 'psc_key', 'agency_key', 'location_key', 'contract_key']) AS k
), counts AS (
    SELECT 'required:' || c AS test_name,
        (SELECT count(*) FROM current_copies WHERE c IN split(reasons, ',')) AS failures
    FROM (SELECT unnest([
        'award_key', 'action_date', 'obligation_amount', 'psc_code', 'parent_uei', 'reported_name'
    ]) AS c)
    UNION ALL SELECT 'unique:' || k, (
        SELECT count(*) FROM (
            SELECT value FROM dimension_keys WHERE name = k GROUP BY value HAVING count(value) > 1))
    FROM key_names
    UNION ALL SELECT 'not_null:' || k,
        (SELECT count(*) FROM dimension_keys WHERE name = k AND value IS NULL)
    FROM key_names
    UNION ALL SELECT 'relationship:' || k, count(f.value) FROM key_names LEFT JOIN (
        FROM (
            UNPIVOT (SELECT COLUMNS('_key$')::VARCHAR FROM fact_transactions)
            ON COLUMNS(*) INTO NAME name VALUE value)
        ANTI JOIN dimension_keys USING (name, value)) f ON name = k
    GROUP BY k
    UNION ALL SELECT 'unique:transaction_key', count(*)
    FROM (SELECT transaction_key FROM fact_transactions GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'hhi_bounds', count(*) FROM category_monthly_metrics
    WHERE hhi < 0 OR hhi > 10000 OR top4_share < 0 OR top4_share > 1.000001
    UNION ALL SELECT 'score_bounds', count(risk_score) FROM category_risk_scores
    WHERE risk_score < 0 OR risk_score > 100 OR NOT is_material
    UNION ALL SELECT 'ownership_overlap', count(*) FROM ownership_rule_overlaps
    UNION ALL SELECT 'named_groups', count(*) FROM unnamed_material_groups
    UNION ALL SELECT 'marts_reconcile', count(*) FROM reconcile_marts_to_fact WHERE NOT matches
)
SELECT *, failures = 0 AS passed FROM counts
