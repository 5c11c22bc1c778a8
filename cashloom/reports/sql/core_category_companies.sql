-- The companies that use categories, but none beyond the three core ones.
-- uses: category_names
SELECT empresa_id FROM category_names
GROUP BY empresa_id
HAVING bool_and(nome IN ('Mensalidades', 'Salários', 'Aluguel'))
