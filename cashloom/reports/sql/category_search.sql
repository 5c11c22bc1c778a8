-- The category names in use that contain a term.
-- uses: category_names
SELECT * FROM category_names WHERE contains(lower(nome), lower('SERVIÇ'))
