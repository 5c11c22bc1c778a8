-- The latest version of each installment.
-- uses: installment_rows
SELECT DISTINCT ON (empresa_id, tipo_evento, id)
    empresa_id, tipo_evento, id, status_normalizado, data_vencimento, total, pago, nao_pago
FROM installment_rows
ORDER BY atualizado_em DESC
