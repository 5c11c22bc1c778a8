-- The yearly income statement of each cost centre.
-- uses: statements_by_centre
SELECT * FROM statements_by_centre WHERE centro IS NOT NULL
