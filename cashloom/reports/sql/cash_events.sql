-- Dated money in and out of three kinds: realised, pending and open, each with its filter names.
-- uses: realised_cash_flow, installment_rows, core_category_companies
SELECT *, money_in - money_out AS net,
    coalesce(list_contains(centres, 'Comercial')
        AND (list_has_any(categories, ['Mensalidades', 'Salários', 'Aluguel'])
            OR empresa_id IN (FROM core_category_companies)), false) AS commercial
FROM (
    SELECT empresa_id, 'realised' AS kind, data_fluxo AS data,
        coalesce(if(tipo_evento_origem = 'RECEITA', valor_liquido, 0), 0)::DECIMAL(38,2) AS money_in,
        coalesce(if(tipo_evento_origem = 'DESPESA', valor_liquido, 0), 0)::DECIMAL(38,2) AS money_out,
        [centro_custo_nome] AS centres, [categoria_nome] AS categories
    FROM realised_cash_flow
    UNION ALL
    SELECT empresa_id, unnest(if(status_normalizado = 'PENDING', ['pending', 'open'], ['open'])),
        data_vencimento,
        coalesce(if(tipo_evento = 'RECEITA', nao_pago, 0), 0),
        coalesce(if(tipo_evento = 'DESPESA', nao_pago, 0), 0),
        [e.nome FOR e IN centros_de_custo], [e.nome FOR e IN categorias]
    FROM installment_rows
    WHERE status_normalizado <> 'ACQUITTED'
)
WHERE data IS NOT NULL
