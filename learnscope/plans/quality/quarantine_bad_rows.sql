WITH kept AS (
    SELECT customer_id, course_id, min(purchase_date) AS bought_on
    FROM purchases WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), screened AS (
    SELECT 'purchases' AS table_name, purchase_id AS row_id, 'null_field' AS reason
    FROM purchases WHERE customer_id || course_id || purchase_date || amount_paid IS NULL
    UNION ALL
    SELECT 'assessments', assessment_id,
           CASE WHEN customer_id || course_id || completion_rate IS NULL THEN 'null_field'
                WHEN bought_on IS NULL THEN 'orphan'
                WHEN completion_date < bought_on THEN 'before_purchase' END
    FROM assessments LEFT JOIN kept USING (customer_id, course_id)
    UNION ALL
    SELECT 'logins', login_id,
           CASE WHEN customer_id || course_id || login_date || login_duration IS NULL
                    THEN 'null_field'
                WHEN bought_on IS NULL THEN 'orphan'
                WHEN login_date < joining_date THEN 'before_joining'
                WHEN row_number() OVER (PARTITION BY login_id) > 1 THEN 'repeat' END
    FROM logins LEFT JOIN kept USING (customer_id, course_id)
    LEFT JOIN customers USING (customer_id)
)
SELECT table_name, row_id, reason, count(*) AS copies
FROM screened WHERE reason IS NOT NULL GROUP BY ALL
