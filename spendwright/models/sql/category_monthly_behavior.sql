-- needs: category_window_rows, fact_transactions
SELECT category_level, category_code, month_start,
    count(*) FILTER (NOT f.is_modification) AS t12m_new_awards,
    count(*) FILTER (f.is_modification) AS t12m_modifications,
    count(*) FILTER (f.is_modification AND f.end_date_moved_days > 30) AS t12m_extensions,
    t12m_modifications / nullif(t12m_new_awards, 0) AS modifications_per_new_award,
    t12m_extensions / nullif(t12m_modifications, 0) AS extension_rate
FROM category_window_rows JOIN fact_transactions f USING (transaction_key)
GROUP BY 1, 2, 3
