SELECT CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, name, id) AS INTEGER) AS pos,
       id, name, category, price, unit, stock, image_url, description
FROM materials
WHERE active = 1 AND name LIKE '%Sand%'
