-- The first recent row of each installment id in a run, marking the paid ones.
-- uses: landed_installments
SELECT DISTINCT ON (empresa_id, data_execucao, id) empresa_id, data_execucao, id AS parametro,
    upper(status) IN ('ACQUITTED', 'PAGO', 'RECEBIDO', 'QUITADO') OR pago > 0 AS is_candidate
FROM landed_installments
WHERE id IS NOT NULL AND (data_pagamento IS NOT NULL OR data_vencimento >= data_execucao - 360)
ORDER BY tipo_evento DESC, pagina, place
