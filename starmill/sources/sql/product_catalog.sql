-- Every product with the names of its subcategory and category.
SELECT p.*, s.code_name AS subcategory, c.code_name AS category, s.parent_id AS category_id
FROM products p
LEFT JOIN code_lists s ON s.code_id = p.subcategory_id
LEFT JOIN code_lists c ON c.code_id = s.parent_id
