-- needs: staged
SELECT selection AS psc_group, action_year AS fiscal_year,
    list_sort(list(obligation_amount)) AS amounts
FROM (SELECT *, unnest([psc_group, '(all)']) AS selection FROM staged)
WHERE NOT is_modification AND obligation_amount > 0 GROUP BY 1, 2
