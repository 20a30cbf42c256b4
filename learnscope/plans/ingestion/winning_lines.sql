-- The newest loaded version of each table's ids.
SELECT loaded.*, coalesce(purchase_id, assessment_id, login_id, customer_id, course_id) AS row_id
FROM ${csv_import} AS loaded JOIN csv_lines USING (line_id, table_name)
WHERE status = 'loaded'
QUALIFY row_number() OVER (PARTITION BY table_name, row_id
                           ORDER BY export_date DESC, line_id DESC) = 1
