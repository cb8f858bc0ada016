-- needs: staged
WITH homes AS (
    SELECT supplier_name, source.recipient_state_code AS state,
        source.recipient_country_code AS country, sum(abs(obligation_amount)) AS dollars
    FROM staged GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY supplier_name ORDER BY dollars DESC, state NULLS LAST, country NULLS LAST) = 1
)
SELECT md5(supplier_name) AS supplier_key, supplier_name,
    count(DISTINCT parent_uei) AS parent_uei_count,
    count(DISTINCT source.recipient_uei) AS recipient_uei_count,
    count(DISTINCT recipient_name) AS recipient_name_count,
    state AS primary_state_code, country AS primary_country_code,
    min(action_date) AS first_action_date, max(action_date) AS last_action_date
FROM staged JOIN homes USING (supplier_name)
GROUP BY supplier_name, state, country
