WITH winners AS MATERIALIZED ${winning_lines},
purchases AS (
    SELECT purchase_id, customer_id, course_id, purchase_date, amount_paid
    FROM winners WHERE table_name = 'purchases'
), assessments AS (
    SELECT customer_id, course_id, completion_rate, rating
    FROM winners WHERE table_name = 'assessments'
), logins AS (
    SELECT login_id, customer_id, course_id, login_date, login_duration
    FROM winners WHERE table_name = 'logins'
)
SELECT customer_id, last_purchase_date, days_since_last_purchase, r_score, total_purchases, f_score,
       total_spent, m_score, rfm_score, segment
FROM ${segment_customers}
