-- A description of each company's scenario in force.
-- uses: current_scenarios
SELECT empresa_id, versao_id, defaulted, renovacao_ativa, len(projections)::INT AS projection_count,
    contratos_excluidos
FROM current_scenarios
