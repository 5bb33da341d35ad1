SELECT CAST(row_number() OVER (ORDER BY active DESC NULLS FIRST, category ASC NULLS LAST, name, id)
            AS INTEGER) AS pos,
       id, name, category, price, unit, stock, image_url, description, active, created_at, updated_at
FROM materials
