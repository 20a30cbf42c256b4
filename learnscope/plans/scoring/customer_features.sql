SELECT *
FROM ${rfm_scoring}
LEFT JOIN ${learning_behavior} USING (customer_id)
LEFT JOIN ${session_engagement} USING (customer_id)
LEFT JOIN ${session_trend} USING (customer_id)
LEFT JOIN ${rating_trend} USING (customer_id)
