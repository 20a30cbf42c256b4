WITH members AS ${customer_segments},
revenue AS (
    SELECT segment, month, sum(amount_paid)::DECIMAL(22, 2) AS amount
    FROM ${sales} JOIN members USING (customer_id) GROUP BY ALL
), cells AS (
    SELECT DISTINCT segment, make_date(2024, n, 1) AS month FROM members, range(1, 13) AS t(n)
)
SELECT cells.*, m.amount AS total_revenue, p.amount AS previous_month_revenue,
       (p.amount * 1.1)::DECIMAL(24, 3) AS revenue_target,
       (m.amount - revenue_target) / nullif(revenue_target, 0) AS revenue_gap
FROM cells
LEFT JOIN revenue AS m ON m.segment = cells.segment AND m.month = cells.month
LEFT JOIN revenue AS p ON p.segment = cells.segment AND p.month + INTERVAL 1 MONTH = cells.month
