-- Receivables and payables in one table, with their side and normalised status.
SELECT *, coalesce(upper(status), 'NONE') AS status_normalizado
FROM (
    SELECT *, 'RECEITA' AS tipo_evento FROM contas_receber
    UNION ALL BY NAME
    SELECT *, 'DESPESA' AS tipo_evento FROM contas_pagar
)
