-- needs: window_rows
SELECT unnest(['psc', 'psc_group']) AS category_level,
    unnest([psc_code, psc_group]) AS category_code, *
FROM window_rows
