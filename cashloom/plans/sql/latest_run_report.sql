-- The leading figures of June 2026 and of that year, from each company's latest completed run.
-- uses: latest_runs, landed_installments, payments_extract, ingest_account_balances, ingest_sales
-- uses: ingest_categories, ingest_statement_tree, page_completeness_audit
WITH ledger AS (
    SELECT *, tipo_evento = 'RECEITA' AS is_in, coalesce(upper(status), '') <> 'ACQUITTED' AS is_open
    FROM landed_installments SEMI JOIN latest_runs USING (empresa_id, data_execucao)
), amounts AS (
    SELECT empresa_id, data_execucao, 'balance' AS figure, saldo_atual AS amount FROM ingest_account_balances
    UNION ALL
    SELECT p.empresa_id, p.data_execucao, if(is_in, 'in', 'out'), valor_liquido
    FROM payments_extract p JOIN ledger l ON l.empresa_id = p.empresa_id AND l.id = id_parcela
    WHERE p.data_pagamento BETWEEN DATE '2026-06-01' AND DATE '2026-06-14'
    UNION ALL
    SELECT empresa_id, data_execucao, if(is_in, 'in', 'out'), nao_pago FROM ledger
    WHERE upper(status) = 'PENDING' AND data_vencimento BETWEEN DATE '2026-06-15' AND DATE '2026-06-30'
    UNION ALL
    SELECT empresa_id, data_execucao, if(is_in, 'overdue in', 'overdue out'), nao_pago FROM ledger
    WHERE is_open AND data_vencimento < DATE '2026-06-15'
    UNION ALL
    SELECT empresa_id, data_execucao, 'accrued', total FROM ledger
    WHERE is_in AND last_day(data_competencia) = DATE '2026-06-30'
    UNION ALL
    SELECT empresa_id, data_execucao, unnest([strftime(data, 'sold %Y'), strftime(data, 'sold %Y-%m')]), total
    FROM ingest_sales
), sums AS (
    SELECT empresa_id, data_execucao,
        coalesce(sum(amount) FILTER (figure = 'balance'), 0) AS saldo_atual,
        coalesce(sum(amount) FILTER (figure = 'in'), 0) AS entradas,
        coalesce(sum(amount) FILTER (figure = 'out'), 0) AS saidas,
        coalesce(sum(amount) FILTER (figure = 'overdue in'), 0) AS cr_vencidas,
        coalesce(sum(amount) FILTER (figure = 'overdue out'), 0) AS cp_vencidas,
        coalesce(sum(amount) FILTER (figure = 'accrued'), 0) AS accrued,
        coalesce(sum(amount) FILTER (figure = 'sold 2026-06'), 0) AS mrr,
        coalesce(sum(amount) FILTER (figure = 'sold 2026'), 0) AS sold,
        coalesce(sum(amount) FILTER (figure = 'sold 2025'), 0) AS sold_before
    FROM latest_runs LEFT JOIN amounts USING (empresa_id, data_execucao)
    GROUP BY ALL
), funding AS (
    SELECT empresa_id, min(data_vencimento) AS funding_date
    FROM (
        SELECT empresa_id, data_vencimento FROM ledger JOIN sums USING (empresa_id)
        WHERE is_open AND data_vencimento >= DATE '2026-06-15'
        QUALIFY saldo_atual + sum(coalesce(if(is_in, nao_pago, -nao_pago), 0))
            OVER (PARTITION BY empresa_id ORDER BY data_vencimento) < 0
    )
    GROUP BY ALL
), statement AS (
    SELECT empresa_id,
        round(sum(share) FILTER (is_in AND dre_grupo = 'Receitas Operacionais'), 9) AS gross,
        sum(share) FILTER (
            NOT is_in AND dre_grupo IN ('Deduções da Receita Bruta', 'Custos Operacionais', 'Despesas Operacionais')
        ) AS spent,
        sum(if(is_in, share, -share)) FILTER (
            dre_grupo IN ('Receitas e Despesas Financeiras', 'Outras Receitas e Despesas Não Operacionais')
        ) AS other
    FROM (
        SELECT empresa_id, data_execucao, is_in, unnest(ids) AS categoria_id, total::DOUBLE / len(ids) AS share
        FROM (SELECT *, [e.id FOR e IN categorias IF e.id <> ''] AS ids FROM ledger)
        WHERE year(data_competencia) = 2026
    )
    JOIN ingest_statement_tree USING (empresa_id, data_execucao, categoria_id)
    SEMI JOIN (SELECT *, id AS categoria_id FROM ingest_categories) USING (empresa_id, data_execucao, categoria_id)
    GROUP BY ALL
)
SELECT empresa_id, data_execucao, saldo_atual, entradas, saidas, entradas - saidas AS liquido,
    coalesce(funding_date - DATE '2026-06-15', 999)::INT AS runway, funding_date, cr_vencidas, cp_vencidas,
    mrr, coalesce(clients, 0) AS n_clientes, greatest(accrued - mrr, 0) AS nao_recorrente,
    coalesce(gross, 0) AS receita_bruta, receita_bruta - coalesce(spent, 0) AS ebitda,
    ebitda + coalesce(other, 0) AS lucro_liquido,
    if(sold_before > 0, 100 * (sold - sold_before)::DOUBLE / sold_before::DOUBLE, NULL)
        + if(receita_bruta > 0, 100 * ebitda / receita_bruta, 0) AS score_r40,
    CASE WHEN score_r40 >= 40 THEN 'Acima de 40%' WHEN score_r40 < 40 THEN 'Abaixo de 40%'
        ELSE 'Sem dados do ano anterior' END AS r40_status,
    coalesce(doubts, 0) AS incomplete_listings
FROM sums
LEFT JOIN funding USING (empresa_id)
LEFT JOIN statement USING (empresa_id)
LEFT JOIN (
    SELECT empresa_id, data_execucao, count(DISTINCT cliente_nome) AS clients FROM ingest_sales
    WHERE last_day(data) = DATE '2026-06-30' GROUP BY ALL
) USING (empresa_id, data_execucao)
LEFT JOIN (
    SELECT empresa_id, data_execucao, count(*) AS doubts FROM page_completeness_audit
    WHERE verdict <> 'complete' GROUP BY ALL
) USING (empresa_id, data_execucao)
