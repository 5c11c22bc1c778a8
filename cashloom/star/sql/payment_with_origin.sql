-- The payments fact.
-- uses: matched_payments
SELECT * EXCLUDE (tipo_evento_financeiro, valor_baixa_sinal, valor_liquido, categorias, centros_de_custo)
FROM matched_payments
