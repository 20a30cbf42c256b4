WITH earned AS (
    SELECT customer_id, sum(profit)::DECIMAL(22, 2) AS total_profit FROM ${sales} GROUP BY ALL
), seen AS (
    SELECT customer_id, max(login_date) AS last_login_date FROM logins GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY segment
                             ORDER BY total_profit DESC NULLS LAST, customer_id) AS priority
FROM ${customer_segments} JOIN earned USING (customer_id) LEFT JOIN seen USING (customer_id)
WHERE segment IN ('At Risk', 'Hibernating')
