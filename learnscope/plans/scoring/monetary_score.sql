SELECT customer_id, total_spent, m_score AS monetary_score FROM ${buyer_scores}
