SELECT CAST(row_number() OVER (ORDER BY category ASC NULLS LAST) AS INTEGER) AS pos, category
FROM (SELECT DISTINCT category FROM materials WHERE active = 1) AS c
