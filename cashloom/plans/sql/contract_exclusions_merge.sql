-- The contracts left out of renewal after the last edit of each.
-- uses: current_scenarios
SELECT empresa_id, id_contrato, edicao_id
FROM (SELECT empresa_id, unnest(contratos_excluidos) AS id_contrato FROM current_scenarios)
FULL JOIN (
    SELECT DISTINCT ON (empresa_id, alvo_id) empresa_id, alvo_id AS id_contrato, acao, edicao_id
    FROM cenario_edicoes
    WHERE acao IN ('excluir_contrato', 'incluir_contrato')
    ORDER BY editado_em DESC, edicao_id DESC
) USING (empresa_id, id_contrato)
WHERE acao IS DISTINCT FROM 'incluir_contrato'
