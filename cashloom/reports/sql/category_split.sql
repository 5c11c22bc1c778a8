-- Each installment in equal shares for its categories.
-- uses: installment_shares
SELECT empresa_id, tipo_evento, id, categoria_id, valor, dre_grupo, dre_subgrupo, entrada_dre
FROM installment_shares
