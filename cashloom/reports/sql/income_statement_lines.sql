-- The income statement as ten display lines.
-- uses: income_statement_report
SELECT empresa_id, ano, line_number, line_name, line_number IN (1, 3, 5, 7, 10) AS subtotal, valor,
    100 * valor / if(receita_bruta = 0, 1, receita_bruta) AS pct_receita_bruta,
    'R$ ' || replace(format('{:,}', round_even(round(abs(valor), 6), 0)::BIGINT), ',', '.') AS valor_label
FROM (
    SELECT *, unnest(range(1, 11))::INT AS line_number,
        unnest(['receita_bruta', 'deducoes', 'receita_liquida', 'custos_operacionais', 'lucro_bruto',
            'despesas_operacionais', 'ebitda', 'resultado_financeiro', 'outras_nao_oper', 'lucro_liquido'])
            AS line_name,
        unnest([receita_bruta, deducoes, receita_liquida, custos_operacionais, lucro_bruto,
            despesas_operacionais, ebitda, resultado_financeiro, outras_nao_oper, lucro_liquido]) AS valor
    FROM income_statement_report
)
