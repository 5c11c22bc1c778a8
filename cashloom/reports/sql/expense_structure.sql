-- Operational and other payables of each due month, against realised revenue.
-- uses: installment_shares, realised_cash_flow
SELECT *,
    100 * desp_oper_real / nullif(rec_realizado, 0)::DOUBLE AS oper_pct,
    100 * desp_nao_oper_real / nullif(rec_realizado, 0)::DOUBLE AS nao_oper_pct
FROM (
    SELECT *, (
        SELECT coalesce(sum(valor_liquido), 0) FROM realised_cash_flow f
        WHERE f.empresa_id = m.empresa_id AND tipo_evento_origem = 'RECEITA'
            AND date_trunc('month', data_fluxo)::DATE = month_start
    ) AS rec_realizado
    FROM (
        SELECT empresa_id, date_trunc('month', data_vencimento)::DATE AS month_start,
            sum(if(dre_grupo IN ('Custos Operacionais', 'Despesas Operacionais', 'Deduções da Receita Bruta'),
                valor, 0)) AS desp_oper_real,
            sum(valor) - desp_oper_real AS desp_nao_oper_real
        FROM installment_shares
        WHERE tipo_evento = 'DESPESA' AND data_vencimento IS NOT NULL
        GROUP BY 1, 2
    ) m
)
