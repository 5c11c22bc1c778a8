-- Each company's last saved scenario, or the default one if it is broken.
SELECT empresa_id, versao_id,
    NOT coalesce(json_type(listed) = 'ARRAY' AND json_type(excluded) = 'ARRAY', false) AS defaulted,
    defaulted OR renovacao_ativa AS renovacao_ativa,
    if(defaulted, [], [e FOR e IN json_extract(listed, '$[*]') IF json_type(e) = 'OBJECT']) AS projections,
    if(defaulted, [], list_sort(list_distinct(
        [json_extract_string(e, '$') FOR e IN json_extract(excluded, '$[*]') IF json_type(e) = 'VARCHAR']
    ))) AS contratos_excluidos
FROM (
    SELECT DISTINCT ON (empresa_id) empresa_id, versao_id, renovacao_ativa,
        TRY_CAST(if(projecoes = '', '[]', projecoes) AS JSON) AS listed,
        TRY_CAST(if(contratos_excluidos = '', '[]', contratos_excluidos) AS JSON) AS excluded
    FROM cenarios
    ORDER BY atualizado_em DESC, versao_id DESC
)
