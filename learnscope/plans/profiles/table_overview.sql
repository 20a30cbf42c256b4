WITH ids AS (
    SELECT 'customers' AS table_name, list(customer_id) AS ids FROM customers
    UNION ALL SELECT 'courses', list(course_id) FROM courses
    UNION ALL SELECT 'purchases', list(purchase_id) FROM purchases
    UNION ALL SELECT 'assessments', list(assessment_id) FROM assessments
    UNION ALL SELECT 'logins', list(login_id) FROM logins
)
SELECT table_name, coalesce(len(ids), 0) AS row_count, coalesce(list_sort(ids)[:5], []) AS first_ids
FROM ids
