SELECT DISTINCT column_name || '_grouped' AS column_name, grouped AS value FROM category_values
