-- Money that moved, by payment day.
-- uses: matched_payments
SELECT empresa_id, id, id_parcela, data_pagamento AS data_fluxo, valor_baixa_sinal AS valor_fluxo,
    valor_liquido, tipo_evento_origem, categoria_nome, centro_custo_nome
FROM matched_payments
