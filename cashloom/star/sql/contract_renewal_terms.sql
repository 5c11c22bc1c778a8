-- The period and value of each contract's assumed renewal.
-- uses: contract_backfill, billing_histories
SELECT c.empresa_id, id, cliente_id, cliente_nome, coalesce(recent_mean, 0) AS valor_base_renovacao,
    coalesce(last_sale > proximo_vencimento, false) AS possui_venda_apos_vencimento,
    if(bills, last_day(coalesce(last_sale, proximo_vencimento)) + 1, NULL) AS competencia_inicio_renovacao,
    (competencia_inicio_renovacao + INTERVAL 11 MONTH)::DATE AS competencia_fim_renovacao,
    12 AS meses_renovacao_automatica,
    coalesce(upper(status) = 'ATIVO' AND sale_count >= 4 AND recent_mean > 0, false)
        AS elegivel_renovacao_sem_churn
FROM (SELECT *, empresa_id IN (SELECT empresa_id FROM billing_histories) AS bills FROM contract_backfill) c
LEFT JOIN billing_histories h ON h.empresa_id = c.empresa_id AND h.id_contrato = c.id
