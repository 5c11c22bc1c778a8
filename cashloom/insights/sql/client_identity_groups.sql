-- Client ids grouped by the names that they share.
WITH RECURSIVE aliases AS (
    SELECT DISTINCT empresa_id, cliente_id, lower(trim(cliente_nome, ' ')) AS name
    FROM (
        SELECT empresa_id, cliente_id, cliente_nome FROM contas_receber
        UNION ALL SELECT empresa_id, cliente_id, cliente_nome FROM vendas
        UNION ALL SELECT empresa_id, cliente_id, cliente_nome FROM contratos
    )
    WHERE cliente_id IS NOT NULL
), reachable AS (
    SELECT empresa_id, cliente_id, cliente_id AS other FROM aliases
    UNION
    SELECT r.empresa_id, r.cliente_id, b.cliente_id
    FROM reachable r
    JOIN aliases a ON a.empresa_id = r.empresa_id AND a.cliente_id = r.other AND a.name <> ''
    JOIN aliases b ON b.empresa_id = a.empresa_id AND b.name = a.name
)
SELECT empresa_id, cliente_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
