-- The payables fact.
-- uses: installment_facts
SELECT empresa_id, id, tipo_evento, data_vencimento, valor_documento, valor_desconto, valor_juros,
    valor_multa, valor_pago_total, valor_documento_sinal, valor_pago_sinal, status_normalizado, esta_vencido
FROM installment_facts
WHERE tipo_evento = 'DESPESA'
