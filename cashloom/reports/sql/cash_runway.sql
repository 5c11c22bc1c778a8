-- The days until the projected balance first turns negative.
-- uses: projected_balance, company_balances
SELECT empresa_id, saldo_atual, coalesce(funding_date - DATE '2026-06-15', 999)::INT AS runway, funding_date,
    coalesce(strftime(funding_date, '%d/%m/%Y'), 'Sem previsao') AS funding_label
FROM company_balances
LEFT JOIN (
    SELECT empresa_id, min(data) AS funding_date FROM projected_balance WHERE saldo < 0 GROUP BY ALL
) USING (empresa_id)
