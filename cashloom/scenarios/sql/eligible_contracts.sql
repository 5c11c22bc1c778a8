-- The contracts that qualify for renewal, marking those left out by hand.
-- uses: contract_renewal_terms, current_scenarios
SELECT c.*, coalesce(list_contains(contratos_excluidos, id), false) AS excluido
FROM contract_renewal_terms c LEFT JOIN current_scenarios USING (empresa_id)
WHERE elegivel_renovacao_sem_churn
