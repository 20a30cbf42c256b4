SELECT customer_id, total_purchases, f_score AS frequency_score FROM ${buyer_scores}
