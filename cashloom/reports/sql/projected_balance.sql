-- The balance after each coming due date of an open installment.
-- uses: cash_events, company_balances
SELECT empresa_id, data, sum(net) AS net_flow,
    saldo_atual + sum(sum(net)) OVER (PARTITION BY empresa_id ORDER BY data) AS saldo
FROM cash_events JOIN company_balances USING (empresa_id)
WHERE kind = 'open' AND data >= DATE '2026-06-15'
GROUP BY empresa_id, data, saldo_atual
