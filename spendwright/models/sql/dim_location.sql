-- needs: staged
SELECT md5(concat(country_code, '|', state_code)) AS location_key, *,
    country_code IS NOT DISTINCT FROM 'USA' AS is_domestic
FROM (
    SELECT DISTINCT source.primary_place_of_performance_country_code AS country_code,
        source.primary_place_of_performance_state_code AS state_code
    FROM staged)
