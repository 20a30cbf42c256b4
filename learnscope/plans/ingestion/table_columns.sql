SELECT table_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
FROM (VALUES
    ('customers', ['customer_id', 'joining_date']),
    ('courses', ['course_id', 'course_name', 'course_category', 'course_price', 'cogs_per_sale']),
    ('purchases', ['purchase_id', 'customer_id', 'course_id', 'purchase_date', 'amount_paid']),
    ('assessments', ['assessment_id', 'customer_id', 'course_id', 'completion_rate', 'rating',
                     'completion_date']),
    ('logins', ['login_id', 'customer_id', 'course_id', 'login_date', 'login_duration'])
) AS t(table_name, names)
