-- The values of all items at paths that their resource does not declare.
-- uses: landed_items
WITH RECURSIVE nodes AS (
    SELECT empresa_id, data_execucao, recurso, parametro, pagina, place::INT AS place,
        NULL::VARCHAR AS column_path, item AS node
    FROM landed_items
    UNION ALL
    SELECT empresa_id, data_execucao, recurso, parametro, pagina, place,
        concat_ws('.', column_path, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member FROM nodes WHERE json_type(node) = 'OBJECT'
    )
), declared AS (
    SELECT resources, unnest(string_split_regex(paths, '\s+')) AS path
    FROM (VALUES
        (['categorias'], 'id nome tipo categoria_pai entrada_dre'),
        (['categorias_dre'], 'descricao subitens categorias_financeiras'),
        (['centros_custo', 'contas_financeiras', 'pessoas'], 'id nome ativo'),
        (['pessoas'], 'perfis endereco.logradouro endereco.numero endereco.cidade.nome'),
        (['saldos_contas_financeiras'], 'saldo_atual'),
        (['contas_receber', 'contas_pagar'], 'id descricao status data_vencimento data_competencia data_pagamento
            total pago nao_pago categorias centros_de_custo valor_composicao.valor_bruto valor_bruto valor
            valor_original valor_previsto valor_composicao.desconto desconto valor_composicao.juros juros
            valor_composicao.multa multa valor_pago baixas.valor_composicao.valor_bruto criado_em atualizado_em'),
        (['contas_receber', 'vendas', 'contratos'], 'cliente.id cliente.nome'),
        (['contas_pagar'], 'fornecedor.id fornecedor.nome'),
        (['transferencias'], 'id data valor descricao origem.id destino.id'),
        (['vendas'], 'id id_contrato data total criado_em'),
        (['contratos'], 'id status numero data_inicio proximo_vencimento'),
        (['notas_fiscais'], 'id numero id_venda data_emissao valor_total status'),
        (['baixas'], 'id id_parcela tipo_evento_financeiro data_pagamento data_baixa data_recebimento
            data_liquidacao baixa.data_pagamento baixa.data_baixa valor_composicao.valor_bruto valor_bruto valor
            valor_composicao.valor_liquido criado_em atualizado_em')
    ) AS listed(resources, paths)
)
SELECT empresa_id, data_execucao, recurso, parametro, pagina, place, column_path,
    CASE json_type(min(node::VARCHAR)) WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind,
    min(node::VARCHAR) AS value_json
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL') AND NOT EXISTS (
    FROM declared WHERE list_contains(resources, recurso) AND starts_with(column_path || '.', path || '.')
)
GROUP BY ALL
