WITH delivered AS (
    FROM (SELECT table_name, row_id, line_id,
                 COLUMNS(* EXCLUDE (table_name, row_id, line_id))::VARCHAR
          FROM ${winning_lines})
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id, line_id))))
), compared AS (
    SELECT table_name, row_id, line_id, count(cell) > 0 AS was_stored,
           string_agg(column_name, ',' ORDER BY place)
               FILTER (value IS DISTINCT FROM cell) AS changes
    FROM delivered JOIN ${table_columns} USING (table_name, column_name)
    LEFT JOIN (SELECT DISTINCT * FROM ${stored_cells}) USING (table_name, row_id, place)
    GROUP BY ALL
)
SELECT table_name, row_id, line_id,
       CASE WHEN NOT was_stored THEN 'inserted' WHEN changes IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action,
       if(was_stored, changes, NULL) AS changed_columns
FROM compared
