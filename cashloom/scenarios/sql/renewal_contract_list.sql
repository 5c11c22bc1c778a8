-- The eligible contracts, each with its company's counts.
-- uses: eligible_contracts
SELECT empresa_id, id, cliente_nome, competencia_inicio_renovacao, competencia_fim_renovacao,
    valor_base_renovacao, excluido,
    count(*) OVER (PARTITION BY empresa_id) AS eligible_count,
    count(*) FILTER (NOT excluido) OVER (PARTITION BY empresa_id) AS included_count
FROM eligible_contracts
