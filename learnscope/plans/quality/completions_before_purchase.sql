SELECT purchase_date, completion_date, course_id, customer_id
FROM assessments JOIN purchases USING (customer_id, course_id)
WHERE completion_date < purchase_date
