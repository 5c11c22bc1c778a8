-- The installments and realised cash with their lists, which publishing must not change.
-- uses: installment_rows, matched_payments
SELECT empresa_id, if(tipo_evento = 'RECEITA', 'cr', 'cp') AS source, id, data_vencimento AS data,
    total AS valor, categorias, centros_de_custo
FROM installment_rows
UNION ALL
SELECT empresa_id, 'realizado', id, data_pagamento, valor_liquido, categorias, centros_de_custo
FROM matched_payments
