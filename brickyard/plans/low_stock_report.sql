SELECT id, name, category, unit, stock
FROM materials
WHERE active = 1 AND stock IS NOT NULL AND stock < 50
