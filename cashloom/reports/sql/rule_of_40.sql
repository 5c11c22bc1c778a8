-- Sales growth plus EBITDA margin of each company and year.
-- uses: income_statement_report
SELECT empresa_id, ano,
    if(sold_before > 0, 100 * (sold - sold_before)::DOUBLE / sold_before::DOUBLE, NULL) AS crescimento_mrr,
    if(receita_bruta > 0, 100 * ebitda / receita_bruta, 0) AS margem_ebitda,
    crescimento_mrr + margem_ebitda AS score_r40, score_r40 >= 40 AS meets_40,
    resultado_financeiro + outras_nao_oper AS despesa_nao_oper
FROM (
    SELECT *,
        (SELECT coalesce(sum(total), 0) FROM vendas v WHERE v.empresa_id = s.empresa_id AND year(data) = ano) AS sold,
        (SELECT sum(total) FROM vendas v WHERE v.empresa_id = s.empresa_id AND year(data) = ano - 1)
            AS sold_before
    FROM income_statement_report s
)
