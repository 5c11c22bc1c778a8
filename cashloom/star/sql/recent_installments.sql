-- The first recent row of each installment id.
-- uses: installment_rows
SELECT DISTINCT ON (empresa_id, id)
    empresa_id, id AS id_parcela, tipo_evento AS tipo_evento_financeiro,
    status, data_vencimento, data_pagamento, pago
FROM installment_rows
WHERE data_pagamento IS NOT NULL OR data_vencimento >= DATE '2025-06-20'
ORDER BY tipo_evento DESC, atualizado_em
