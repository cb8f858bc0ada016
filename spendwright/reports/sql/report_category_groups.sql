-- needs: dim_product_service
SELECT psc_group, max(COLUMNS(['category_name', 'category_type', 'is_core_product']))
FROM dim_product_service GROUP BY psc_group
