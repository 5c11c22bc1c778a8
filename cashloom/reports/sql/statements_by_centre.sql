-- The income statement under each cost-centre name, and under a null one for the whole company.
-- uses: installment_shares
SELECT empresa_id, centro, ano,
    -- Shares that cancel out leave a floating-point residue, which must not pass for revenue.
    if(abs(sum(gross)) < 1e-9, 0, sum(gross)) AS receita_bruta,
    coalesce(sum(expense) FILTER (dre_grupo = 'Deduções da Receita Bruta'), 0) AS deducoes,
    receita_bruta - deducoes AS receita_liquida,
    coalesce(sum(expense) FILTER (dre_grupo = 'Custos Operacionais'), 0) AS custos_operacionais,
    receita_liquida - custos_operacionais AS lucro_bruto,
    coalesce(sum(expense) FILTER (dre_grupo = 'Despesas Operacionais'), 0) AS despesas_operacionais,
    lucro_bruto - despesas_operacionais AS ebitda,
    coalesce(sum(revenue - expense) FILTER (dre_grupo = 'Receitas e Despesas Financeiras'), 0)
        AS resultado_financeiro,
    coalesce(sum(revenue - expense) FILTER (dre_grupo = 'Outras Receitas e Despesas Não Operacionais'), 0)
        AS outras_nao_oper,
    ebitda + resultado_financeiro + outras_nao_oper AS lucro_liquido
FROM (
    SELECT *, unnest(list_append(list_distinct([e.nome FOR e IN centros_de_custo]), NULL)) AS centro,
        if(tipo_evento = 'RECEITA', valor, 0) AS revenue, if(tipo_evento = 'DESPESA', valor, 0) AS expense,
        if(dre_grupo = 'Receitas Operacionais', revenue, 0) AS gross
    FROM installment_shares
    WHERE ano IS NOT NULL
)
GROUP BY empresa_id, centro, ano
