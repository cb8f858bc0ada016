-- needs: category_window_rows
WITH nets AS (
    SELECT category_level, category_code, month_start, supplier_name,
        sum(if(action_month = month_start, obligation_amount, 0)) AS own,
        sum(obligation_amount) AS net,
        (sum(if(is_not_competed, obligation_amount, 0)) * 100)::HUGEINT AS uncompeted_cents,
        if(net > 0, (net * 100)::HUGEINT, NULL) AS held
    FROM category_window_rows GROUP BY 1, 2, 3, 4
)
SELECT category_level, category_code, month_start,
    sum(own)::DECIMAL(28, 2) AS month_obligation,
    sum(net)::DECIMAL(28, 2) AS t12m_obligation,
    count(held) AS t12m_supplier_count,
    ((20000 * sum(held * held) // (sum(held) * sum(held)) + 1) // 2)::INTEGER AS hhi,
    list_sum(max(held, 4)) / sum(held) AS top4_share,
    max(held) / sum(held) AS top_supplier_share,
    sum(uncompeted_cents) / nullif((sum(net) * 100)::HUGEINT, 0) AS not_competed_share
FROM nets GROUP BY 1, 2, 3
