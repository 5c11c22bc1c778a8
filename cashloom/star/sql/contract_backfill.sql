-- The listed contracts and those that only sales mention.
SELECT empresa_id, id, status, numero, data_inicio, proximo_vencimento, cliente_id, cliente_nome,
    false AS backfilled
FROM contratos
UNION ALL
SELECT empresa_id, id_contrato, if(max(data) OVER sales >= DATE '2026-06-15', 'ATIVO', 'INATIVO'), 0,
    min(data) OVER sales, min(data) FILTER (data >= DATE '2026-06-15') OVER sales,
    cliente_id, cliente_nome, true
FROM vendas v
WHERE id_contrato IS NOT NULL
    AND NOT EXISTS (FROM contratos c WHERE c.empresa_id = v.empresa_id AND c.id = v.id_contrato)
WINDOW sales AS (PARTITION BY empresa_id, id_contrato)
QUALIFY row_number() OVER (
    sales ORDER BY data DESC NULLS FIRST, id DESC, cliente_id DESC NULLS LAST, cliente_nome DESC NULLS LAST
) = 1
