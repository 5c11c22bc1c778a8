-- Recent installments that are paid in full or in part.
-- uses: recent_installments
SELECT empresa_id, id_parcela, tipo_evento_financeiro
FROM recent_installments
WHERE upper(status) IN ('ACQUITTED', 'PAGO', 'RECEBIDO', 'QUITADO') OR pago > 0
