-- needs: window_rows
SELECT psc_group, month_start,
    sum(obligation_amount)::DECIMAL(28, 2) AS t12m_obligation,
    sum(if(is_not_competed, obligation_amount, 0))::DECIMAL(28, 2) AS not_competed_obligation,
    sum(if(NOT is_not_competed AND offers_received = 1, obligation_amount, 0))::DECIMAL(28, 2)
        AS one_offer_obligation,
    (not_competed_obligation + one_offer_obligation) / nullif(t12m_obligation, 0)
        AS limited_competition_share
FROM window_rows GROUP BY 1, 2
