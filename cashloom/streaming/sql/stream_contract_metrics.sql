-- The billing history and renewal value of each contract with a dated sale.
-- uses: billing_histories
SELECT empresa_id, id_contrato, sale_count AS quantidade_vendas_vinculadas, months AS meses_faturados,
    first_sale AS primeira_venda, last_sale AS ultima_venda, recent_mean AS valor_base_renovacao
FROM billing_histories
