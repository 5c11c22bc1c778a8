-- The shares of all installments, with nothing for those that fail the filter of core categories.
-- uses: installment_shares, core_category_companies
SELECT * REPLACE (if(
    list_has_any([e.nome FOR e IN categorias], ['Mensalidades', 'Salários', 'Aluguel'])
        OR empresa_id IN (FROM core_category_companies), valor, 0) AS valor)
FROM installment_shares
