WITH grid AS (
    SELECT (n // 25 + 1)::INT AS r_score, (n // 5 % 5 + 1)::INT AS f_score,
           (n % 5 + 1)::INT AS m_score
    FROM range(125) AS t(n)
), cells AS (
    SELECT r_score, f_score, m_score, count(customer_id) AS customers,
           coalesce(sum(total_spent), 0)::DECIMAL(22, 2) AS total_spent
    FROM grid LEFT JOIN ${rfm_scoring} USING (r_score, f_score, m_score)
    GROUP BY ALL
)
SELECT *, customers / nullif(sum(customers) OVER (), 0) AS customer_share,
       total_spent / nullif(sum(total_spent) OVER (), 0) AS spend_share
FROM cells
