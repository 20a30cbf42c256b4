SELECT * FROM ${buyer_scores} WHERE customer_id IS NOT NULL
