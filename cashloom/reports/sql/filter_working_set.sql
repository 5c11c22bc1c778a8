-- The receivables, payables and realised cash of the commercial view.
-- uses: installment_rows, realised_cash_flow, core_category_companies
SELECT empresa_id, if(tipo_evento = 'RECEITA', 'cr', 'cp') AS source, id, data_vencimento AS data, total AS valor
FROM installment_rows
WHERE list_contains([e.nome FOR e IN centros_de_custo], 'Comercial')
    AND (list_has_any([e.nome FOR e IN categorias], ['Mensalidades', 'Salários', 'Aluguel'])
        OR empresa_id IN (FROM core_category_companies))
UNION ALL
SELECT empresa_id, 'realizado', id, data_fluxo, valor_liquido
FROM realised_cash_flow
WHERE centro_custo_nome = 'Comercial'
    AND (categoria_nome IN ('Mensalidades', 'Salários', 'Aluguel')
        OR empresa_id IN (FROM core_category_companies))
