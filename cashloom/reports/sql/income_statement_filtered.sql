-- The statement and rule of 40 under the filter of core categories.
-- swaps: installment_shares -> core_category_shares
-- uses: income_statement_report, rule_of_40
SELECT * EXCLUDE (meets_40, despesa_nao_oper)
FROM income_statement_report JOIN rule_of_40 USING (empresa_id, ano)
