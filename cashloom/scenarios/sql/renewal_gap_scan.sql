-- The month from which each renewing contract is no longer invoiced.
-- uses: eligible_contracts
WITH open_amounts AS (
    SELECT c.*, (
        SELECT coalesce(sum(nao_pago), 0) FROM contas_receber r
        WHERE r.empresa_id = c.empresa_id AND r.cliente_id = c.cliente_id
            AND date_trunc('month', data_vencimento)::DATE = c.due
    ) AS unpaid
    FROM (
        SELECT *, unnest(generate_series(
            competencia_inicio_renovacao - INTERVAL 1 MONTH, competencia_fim_renovacao, INTERVAL 1 MONTH
        ))::DATE AS due
        FROM (SELECT *, row_number() OVER () AS contract_row FROM eligible_contracts WHERE NOT excluido)
    ) c
)
SELECT empresa_id, id, if(opening = 0, competencia_inicio_renovacao, first_drop) AS add_from,
    competencia_fim_renovacao, valor_base_renovacao,
    CASE WHEN opening = 0 THEN 'not_invoiced' WHEN first_drop IS NULL THEN 'still_invoiced' ELSE 'drop' END
        AS reason
FROM (
    SELECT contract_row, empresa_id, id, competencia_inicio_renovacao, competencia_fim_renovacao,
        valor_base_renovacao, first(unpaid ORDER BY due) AS opening,
        min(due) FILTER (unpaid < unpaid_before - valor_base_renovacao * 0.5) AS first_drop
    FROM (SELECT *, lag(unpaid) OVER (PARTITION BY contract_row ORDER BY due) AS unpaid_before FROM open_amounts)
    GROUP BY ALL
)
