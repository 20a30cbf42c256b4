WITH lines AS (
    SELECT *, if(status = 'loaded', table_name, NULL) AS loaded_as
    FROM ${parsed_lines} WHERE status <> 'header'
)
SELECT line_id, table_name, status,
       CASE WHEN loaded_as = 'customers' THEN fields[1]
            WHEN loaded_as <> 'courses' THEN fields[2] END AS customer_id,
       if(loaded_as = 'customers', fields[2], NULL)::DATE AS joining_date,
       CASE WHEN loaded_as = 'courses' THEN fields[1]
            WHEN loaded_as <> 'customers' THEN fields[3] END AS course_id,
       if(loaded_as = 'courses', fields[2], NULL) AS course_name,
       if(loaded_as = 'courses', fields[3], NULL) AS course_category,
       if(loaded_as = 'courses', fields[4], NULL)::DECIMAL(12, 2) AS course_price,
       if(loaded_as = 'courses', fields[5], NULL)::DECIMAL(12, 2) AS cogs_per_sale,
       if(loaded_as = 'purchases', fields[1], NULL) AS purchase_id,
       if(loaded_as = 'purchases', fields[4], NULL)::DATE AS purchase_date,
       if(loaded_as = 'purchases', fields[5], NULL)::DECIMAL(12, 2) AS amount_paid,
       if(loaded_as = 'assessments', fields[1], NULL) AS assessment_id,
       if(loaded_as = 'assessments', fields[4], NULL)::DECIMAL(3, 2) AS completion_rate,
       if(loaded_as = 'assessments', fields[5], NULL)::DECIMAL(2, 1) AS rating,
       if(loaded_as = 'assessments', fields[6], NULL)::DATE AS completion_date,
       if(loaded_as = 'logins', fields[1], NULL) AS login_id,
       if(loaded_as = 'logins', fields[4], NULL)::DATE AS login_date,
       if(loaded_as = 'logins', fields[5], NULL)::INT AS login_duration
FROM lines
