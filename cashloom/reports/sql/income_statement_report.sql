-- The yearly income statement of each company.
-- uses: statements_by_centre
SELECT * EXCLUDE (centro) FROM statements_by_centre WHERE centro IS NULL
