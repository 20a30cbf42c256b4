SELECT customer_id, course_id, assessment_id, NULL::VARCHAR AS purchase_id
FROM assessments ANTI JOIN purchases USING (customer_id, course_id)
