-- Each run's receivables and payables.
-- uses: landed_installments
SELECT * EXCLUDE (pagina, place) FROM landed_installments
