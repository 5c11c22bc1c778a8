-- Every installment as a signed amount on its due date.
-- uses: installment_facts
SELECT empresa_id, id, tipo_evento, status_normalizado,
    data_vencimento AS data_fluxo, valor_documento_sinal AS valor_fluxo
FROM installment_facts
