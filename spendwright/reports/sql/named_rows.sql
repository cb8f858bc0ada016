-- needs: dim_product_service
SELECT s.* EXCLUDE (source), category_name FROM staged s JOIN dim_product_service USING (psc_code)
