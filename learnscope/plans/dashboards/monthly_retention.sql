WITH months AS (
    SELECT month, nullif(count(n), 0) AS buyers,
           nullif(count(*) FILTER (n > 1), 0) AS returning_customers,
           buyers - coalesce(returning_customers, 0) AS new_customers,
           returning_customers / buyers AS repeat_purchase_rate
    FROM ${sales_months}
    LEFT JOIN (SELECT month, count(*) AS n FROM ${sales} GROUP BY month, customer_id) USING (month)
    GROUP BY month
)
SELECT m.*, p.new_customers AS previous_month_new_customers,
       p.repeat_purchase_rate AS previous_month_repeat_purchase_rate,
       100 * (m.repeat_purchase_rate - p.repeat_purchase_rate) AS change_points
FROM months AS m LEFT JOIN months AS p ON p.month + INTERVAL 1 MONTH = m.month
