-- The distinct category names on each company's installments.
-- uses: installment_rows
SELECT DISTINCT empresa_id, unnest([e.nome FOR e IN categorias IF e.nome <> '']) AS nome
FROM installment_rows
