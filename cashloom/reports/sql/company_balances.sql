-- Each company's balance and the day of its last payment.
-- uses: payment_fact
SELECT empresa_id, coalesce(sum(saldo_atual), 0) AS saldo_atual,
    (SELECT max(data_pagamento) FROM payment_fact p WHERE p.empresa_id = s.empresa_id) AS last_payment
FROM saldos_contas_financeiras s
GROUP BY empresa_id
