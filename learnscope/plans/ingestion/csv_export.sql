SELECT table_name, column_name, count(row_id) AS row_count,
       row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       if(regexp_matches(column_name, '_(id|name|category)$'), coalesce(sum(length(cell)), 0), NULL)
           ::BIGINT AS text_length
FROM ${table_columns} LEFT JOIN ${stored_cells} USING (table_name, place)
GROUP BY table_name, column_name
