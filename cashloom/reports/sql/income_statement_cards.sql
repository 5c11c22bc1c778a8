-- Display texts of each year's growth, margin, score and expense cards.
-- uses: income_statement_report, rule_of_40
SELECT empresa_id, ano,
    coalesce(if(percents[1] LIKE '-%', '', '+') || percents[1], 'N/D') AS crescimento_label,
    if(percents[2] LIKE '-%', '', '+') || percents[2] AS margem_label,
    coalesce(if(round(score_r40, 9) < 0, '-', '') || round_even(round(abs(score_r40), 9), 0)::BIGINT || '%', 'N/D')
        AS score_label,
    amounts[1] AS oper_label, percents[3] AS oper_pct_label,
    amounts[2] AS nao_oper_label, percents[4] AS nao_oper_pct_label,
    CASE WHEN score_r40 >= 40 THEN 'Acima de 40%' WHEN score_r40 < 40 THEN 'Abaixo de 40%'
        ELSE 'Sem dados do ano anterior' END AS r40_status
FROM (
    SELECT *,
        [
            'R$ ' || replace(format('{:,}', round_even(round(abs(amount), 6), 0)::BIGINT), ',', '.')
            FOR amount IN [despesas_operacionais, despesa_nao_oper]
        ] AS amounts,
        [
            if(round(part, 9) < 0, '-', '') || format('{:.1f}%', round_even(round(10 * abs(part), 8), 0) / 10)
            FOR part IN [
                crescimento_mrr,
                margem_ebitda,
                100 * despesas_operacionais / if(receita_bruta = 0, 1, receita_bruta),
                100 * despesa_nao_oper / if(receita_bruta = 0, 1, receita_bruta)
            ]
        ] AS percents
    FROM income_statement_report JOIN rule_of_40 USING (empresa_id, ano)
)
