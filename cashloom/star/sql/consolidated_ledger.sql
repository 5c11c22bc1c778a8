-- Both sides in one table, with their accrual and due months.
-- uses: installment_facts
SELECT empresa_id, id, tipo_evento, cliente_id, fornecedor_id, total, nao_pago,
    valor_documento_sinal, esta_vencido,
    strftime(data_competencia, '%Y-%m') AS ano_mes_competencia,
    strftime(data_vencimento, '%Y-%m') AS ano_mes_vencimento
FROM installment_facts
