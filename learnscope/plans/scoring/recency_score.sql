SELECT customer_id, last_purchase_date, days_since_last_purchase, r_score AS recency_score
FROM ${buyer_scores}
