-- The billing history of each contract row.
-- uses: contract_backfill, billing_histories
SELECT c.empresa_id, id, coalesce(sale_count, 0) AS quantidade_vendas_vinculadas,
    coalesce(months, 0) AS meses_faturados, coalesce(sale_count >= 4, false) AS possui_historico_recorrente,
    first_sale AS primeira_venda, last_sale AS ultima_venda, date_trunc('month', last_sale)::DATE AS competencia_ultima_venda,
    coalesce(last_amount, 0) AS valor_ultima_venda, coalesce(recent_mean, 0) AS valor_medio_ultimos_3_meses
FROM contract_backfill c
LEFT JOIN billing_histories h ON h.empresa_id = c.empresa_id AND h.id_contrato = c.id
