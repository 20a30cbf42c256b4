WITH all_rows AS (
    SELECT 'purchases' AS table_name, purchase_id AS id, customer_id, course_id FROM purchases
    UNION ALL SELECT 'assessments', assessment_id, customer_id, course_id FROM assessments
    UNION ALL SELECT 'logins', login_id, customer_id, course_id FROM logins
    UNION ALL SELECT 'customers', customer_id, NULL, NULL FROM customers
    UNION ALL SELECT 'courses', course_id, NULL, NULL FROM courses
), counts AS (
    SELECT table_name,
           count(id) - count(DISTINCT id) AS repeated_id,
           count(customer_id || course_id)
               - count(DISTINCT (customer_id, course_id))
                 FILTER (customer_id || course_id IS NOT NULL) AS repeated_pair,
           count(customer_id)
               FILTER (customer_id NOT IN (SELECT customer_id FROM customers)) AS unknown_customer,
           count(course_id)
               FILTER (course_id NOT IN (SELECT course_id FROM courses)) AS unknown_course
    FROM unnest(['customers', 'courses', 'purchases', 'assessments', 'logins']) AS t(table_name)
    LEFT JOIN all_rows USING (table_name)
    GROUP BY table_name
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME check_name VALUE row_count)
WHERE check_name = 'repeated_id'
   OR table_name IN ('purchases', 'assessments')
   OR table_name = 'logins' AND check_name <> 'repeated_pair'
