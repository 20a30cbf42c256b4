SELECT customer_id, r_score, f_score, m_score, rfm_score, segment FROM ${segment_customers}
