-- The row count of each completed run's raw and star tables.
-- uses: landed_items, landed_requests, landed_installments, followed_up_installments
-- uses: ingest_sales, ingest_transfers, ingest_account_balances, payments_extract
WITH source_rows AS (
    SELECT empresa_id, data_execucao, recurso AS source, 1 AS weight FROM landed_items
    WHERE in_window AND recurso NOT IN ('transferencias', 'saldos_contas_financeiras', 'baixas')
    UNION ALL SELECT empresa_id, data_execucao, 'transferencias', 1 FROM ingest_transfers
    UNION ALL SELECT empresa_id, data_execucao, 'baixas', 1 FROM payments_extract
    UNION ALL SELECT empresa_id, data_execucao, 'parcelas', 1 FROM followed_up_installments
    UNION ALL SELECT empresa_id, data_execucao, 'ledger', 1 FROM landed_installments
    UNION ALL
    SELECT empresa_id, data_execucao, 'saldos_contas_financeiras', 1
    FROM ingest_account_balances WHERE outcome = 'ok'
    UNION ALL
    SELECT empresa_id, data_execucao, 'contratos', 1
    FROM (
        SELECT empresa_id, data_execucao, id_contrato FROM ingest_sales WHERE id_contrato IS NOT NULL
        EXCEPT
        SELECT empresa_id, data_execucao, item->>'id' FROM landed_items WHERE recurso = 'contratos'
    ) SEMI JOIN (FROM landed_requests WHERE recurso = 'contratos') USING (empresa_id, data_execucao)
    UNION ALL
    SELECT p.empresa_id, p.data_execucao, 'matched payments', 1
    FROM payments_extract p
    LEFT JOIN landed_installments i
        ON i.empresa_id = p.empresa_id AND i.data_execucao = p.data_execucao AND i.id = p.id_parcela
    UNION ALL
    SELECT empresa_id, data_execucao, 'days', max(seen) - min(seen) + 1
    FROM (
        SELECT empresa_id, data_execucao, unnest([data_vencimento, data_competencia, data_pagamento]) AS seen
        FROM landed_installments
        UNION ALL
        SELECT empresa_id, data_execucao, data_pagamento FROM payments_extract
    )
    GROUP BY empresa_id, data_execucao
), requested AS (
    SELECT DISTINCT empresa_id, data_execucao, recurso FROM landed_requests WHERE NOT run_aborted
), expected AS (
    SELECT empresa_id, data_execucao, 'raw' AS layer, recurso AS table_name, recurso AS source FROM requested
    UNION SELECT empresa_id, data_execucao, 'raw', 'parcelas', 'parcelas' FROM requested
    UNION SELECT empresa_id, data_execucao, 'analytics', 'dim_pessoa', recurso FROM requested WHERE recurso = 'pessoas'
    UNION
    SELECT empresa_id, data_execucao, 'analytics', unnest(map_entries(MAP {
        'dim_calendario': 'days',
        'dim_categoria': 'categorias',
        'dim_categoria_dre': 'categorias_dre',
        'dim_centro_custo': 'centros_custo',
        'dim_conta_financeira': 'contas_financeiras',
        'fato_baixas': 'matched payments',
        'fato_contas_a_pagar': 'contas_pagar',
        'fato_contas_a_receber': 'contas_receber',
        'fato_contratos': 'contratos',
        'fato_financeiro_consolidado': 'ledger',
        'fato_fluxo_caixa_compromissado': 'ledger',
        'fato_fluxo_caixa_realizado': 'matched payments',
        'fato_saldos_contas': 'saldos_contas_financeiras',
        'fato_transferencias': 'transferencias',
        'fato_vendas': 'vendas'
    }), recursive := true)
    FROM requested
)
SELECT empresa_id, data_execucao, layer, table_name, coalesce(sum(weight), 0)::BIGINT AS row_count,
    row_count = 0 AS zero_rows
FROM expected LEFT JOIN source_rows USING (empresa_id, data_execucao, source)
GROUP BY 1, 2, 3, 4
