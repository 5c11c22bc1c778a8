-- Each company's renewal switch, with its exclusions after the edits.
-- uses: current_scenarios, contract_exclusions_merge
SELECT empresa_id, coalesce(renovacao_ativa, true) AS renovacao_ativa, left_out AS contratos_excluidos
FROM current_scenarios
FULL JOIN (SELECT empresa_id, list(id_contrato) AS left_out FROM contract_exclusions_merge GROUP BY ALL)
    USING (empresa_id)
