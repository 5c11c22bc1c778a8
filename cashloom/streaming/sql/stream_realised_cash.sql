-- The realised cash of each company and day.
-- uses: realised_cash_flow
SELECT empresa_id, data_fluxo,
    coalesce(sum(valor_liquido) FILTER (tipo_evento_origem = 'RECEITA'), 0) AS entradas,
    coalesce(sum(valor_liquido) FILTER (tipo_evento_origem = 'DESPESA'), 0) AS saidas,
    coalesce(sum(valor_liquido) FILTER (tipo_evento_origem IS NULL), 0) AS unmatched,
    count(*) AS flow_rows
FROM realised_cash_flow
WHERE data_fluxo IS NOT NULL
GROUP BY ALL
