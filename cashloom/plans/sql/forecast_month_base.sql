-- One row for each named projection and month.
-- uses: saved_projections
SELECT empresa_id, place, data_mes, year(data_mes)::INT AS ano, month(data_mes)::INT AS mes_num,
    ['Janeiro', 'Fevereiro', 'Marco', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][mes_num] AS mes_nome,
    strftime(data_mes, '%Y-%m') AS ano_mes, tipo AS tipo_fluxo, valor_mensal AS valor
FROM (
    SELECT *, unnest(generate_series(data_ini, if(saved_end <> '', data_fim, data_ini), INTERVAL 1 MONTH))::DATE
        AS data_mes
    FROM saved_projections
    WHERE nome <> ''
)
