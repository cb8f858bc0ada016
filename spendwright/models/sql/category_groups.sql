-- needs: staged
SELECT DISTINCT unnest(['psc', 'psc_group']) AS category_level,
    unnest([psc_code, psc_group]) AS category_code, psc_group
FROM staged
