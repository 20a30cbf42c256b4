-- Every cell of the five stored tables as text, with its row's id and its column's place.
WITH stored(table_name, cells) AS (
    SELECT 'customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers
    UNION ALL SELECT 'courses', [UNPACK(COLUMNS(*)::VARCHAR)] FROM courses
    UNION ALL SELECT 'purchases', [UNPACK(COLUMNS(*)::VARCHAR)] FROM purchases
    UNION ALL SELECT 'assessments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM assessments
    UNION ALL SELECT 'logins', [UNPACK(COLUMNS(*)::VARCHAR)] FROM logins
)
SELECT table_name, cells[1] AS row_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
FROM stored
