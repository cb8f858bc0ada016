-- needs: staged
SELECT psc_code AS psc_key, psc_code,
    source.product_or_service_code_description AS psc_description,
    psc_group,
    coalesce(names.category_name,
        if(psc_code LIKE 'A%', 'Other research and development', 'Unclassified')) AS category_name,
    if(psc_code LIKE 'A%', 'Research and development',
        if(regexp_matches(psc_code, '^[B-Z]'), 'Services', 'Products')) AS category_type,
    psc_group IN ('14', '15', '16', '17', '18', '28') AS is_core_product
FROM staged LEFT JOIN psc_group_names names USING (psc_group)
QUALIFY row_number() OVER (
    PARTITION BY psc_code ORDER BY action_date DESC, transaction_key DESC) = 1
