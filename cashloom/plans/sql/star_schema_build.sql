-- The row count and control total of each star table.
-- uses: category_dim, calendar_dim, contract_renewal_terms, payment_with_origin
-- uses: realised_cash_flow, committed_cash_flow, consolidated_ledger
SELECT table_name, row_count, coalesce(amount, 0) AS control_total
FROM (
    SELECT 'fato_contas_a_receber' AS table_name, count(*) AS row_count, sum(total) AS amount FROM contas_receber
    UNION ALL SELECT 'fato_contas_a_pagar', count(*), sum(total) FROM contas_pagar
    UNION ALL SELECT 'fato_contratos', count(*), sum(valor_base_renovacao) FROM contract_renewal_terms
    UNION ALL SELECT 'fato_baixas', count(*), sum(valor_baixa) FROM payment_with_origin
    UNION ALL SELECT 'fato_fluxo_caixa_realizado', count(*), sum(valor_fluxo) FROM realised_cash_flow
    UNION ALL SELECT 'fato_fluxo_caixa_compromissado', count(*), sum(valor_fluxo) FROM committed_cash_flow
    UNION ALL SELECT 'fato_financeiro_consolidado', count(*), sum(total) FROM consolidated_ledger
    UNION ALL SELECT 'fato_saldos_contas', count(*), sum(saldo_atual) FROM saldos_contas_financeiras
    UNION ALL SELECT 'fato_vendas', count(*), sum(total) FROM vendas
    UNION ALL SELECT 'dim_categoria', count(*), NULL FROM category_dim
    UNION ALL SELECT 'dim_calendario', count(*), NULL FROM calendar_dim
    UNION ALL SELECT 'dim_categoria_dre', count(*), NULL FROM categorias_dre
    UNION ALL SELECT 'dim_centro_custo', count(*), NULL FROM centros_custo
)
