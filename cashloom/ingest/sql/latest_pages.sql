-- The last response to each call, with its items and the state of its request and run.
SELECT *,
    bool_or(NOT good) OVER (PARTITION BY empresa_id, data_execucao, recurso, parametro) AS failed,
    bool_or(NOT good AND recurso NOT IN ('saldos_contas_financeiras', 'transferencias', 'notas_fiscais', 'baixas'))
        OVER (PARTITION BY empresa_id, data_execucao) AS run_aborted
FROM (
    SELECT * EXCLUDE (corpo),
        if(status_http = 200, TRY_CAST(corpo AS JSON), NULL) AS body,
        coalesce(status_http = 204, false) OR body IS NOT NULL AS good,
        recurso IN ('categorias_dre', 'baixas') AS any_shape,
        [e FOR e IN CASE
            WHEN recurso = 'saldos_contas_financeiras' THEN [body]
            WHEN any_shape AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
            WHEN json_type(body, '$.itens') = 'ARRAY' THEN json_extract(body, '$.itens[*]')
            WHEN recurso = 'categorias_dre' AND json_type(body, '$.categorias') = 'ARRAY'
                THEN json_extract(body, '$.categorias[*]')
            WHEN recurso = 'baixas' AND json_type(body, '$.baixas') = 'ARRAY' THEN json_extract(body, '$.baixas[*]')
            WHEN recurso = 'baixas' AND json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]')
            WHEN any_shape AND len(json_keys(body)) > 0 THEN [body]
            ELSE [] END IF json_type(e) = 'OBJECT'] AS items
    FROM (
        SELECT DISTINCT ON (empresa_id, data_execucao, recurso, parametro, pagina) *
        FROM respostas_api
        ORDER BY resposta_id DESC
    )
)
