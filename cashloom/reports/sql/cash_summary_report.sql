-- The balance, money in and out and runway of each company and month.
-- uses: company_months, cash_events, cash_runway
SELECT m.empresa_id, month_start, m.saldo_atual,
    coalesce(sum(money_in), 0) AS entradas, coalesce(sum(money_out), 0) AS saidas, coalesce(sum(net), 0) AS liquido,
    runway, funding_date
FROM company_months m
JOIN cash_runway r USING (empresa_id)
LEFT JOIN cash_events e ON e.empresa_id = m.empresa_id AND data BETWEEN month_start AND month_end
    AND kind = if(data < DATE '2026-06-15', 'realised', 'pending')
GROUP BY ALL
