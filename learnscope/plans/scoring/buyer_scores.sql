-- The RFM scores of every buyer, the one with the null id included.
WITH buyers AS (
    SELECT customer_id, max(purchase_date) AS last_purchase_date, count(*) AS total_purchases,
           sum(amount_paid)::DECIMAL(22, 2) AS total_spent
    FROM purchases GROUP BY ALL
)
SELECT customer_id, last_purchase_date,
       (DATE '2024-12-31' - last_purchase_date)::INT AS days_since_last_purchase,
       1 + len([d FOR d IN [30, 90, 180, 365] IF DATE '2024-12-31' - last_purchase_date <= d])::INT
           AS r_score,
       total_purchases,
       ntile(5) OVER (ORDER BY total_purchases, customer_id NULLS LAST)::INT AS f_score,
       total_spent,
       ntile(5) OVER (ORDER BY total_spent NULLS LAST, customer_id NULLS LAST)::INT AS m_score,
       r_score + f_score + m_score AS rfm_score
FROM buyers
