WITH delivered AS (
    SELECT purchase_id, customer_id, course_id, purchase_date, amount_paid
    FROM ${winning_lines} WHERE table_name = 'purchases'
)
SELECT * FROM delivered UNION ALL SELECT * FROM purchases ANTI JOIN delivered USING (purchase_id)
