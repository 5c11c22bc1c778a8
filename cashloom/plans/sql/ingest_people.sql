-- Each run's clients and suppliers.
-- uses: landed_items
SELECT empresa_id, data_execucao, item->>'id' AS id, item->>'nome' AS nome,
    TRY_CAST(item->>'ativo' AS BOOLEAN) AS ativo,
    from_json(json_extract(item, '$.perfis'), '["VARCHAR"]') AS perfis,
    item->>'$.endereco.logradouro' AS endereco_logradouro, item->>'$.endereco.numero' AS endereco_numero,
    item->>'$.endereco.cidade.nome' AS endereco_cidade_nome
FROM landed_items
WHERE recurso = 'pessoas'
