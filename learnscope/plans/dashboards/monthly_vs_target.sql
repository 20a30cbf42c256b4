WITH months AS (
    SELECT month, sum(amount_paid)::DECIMAL(22, 2) AS total_revenue,
           sum(profit)::DECIMAL(22, 2) AS total_profit,
           nullif(count(purchase_id), 0) AS total_purchases
    FROM ${sales_months} LEFT JOIN ${sales} USING (month) GROUP BY month
)
SELECT m.*,
       p.total_revenue AS previous_month_revenue,
       p.total_profit AS previous_month_profit,
       p.total_purchases AS previous_month_purchases,
       (p.total_revenue * 1.1)::DECIMAL(24, 3) AS revenue_target,
       (p.total_profit * 1.1)::DECIMAL(24, 3) AS profit_target,
       (p.total_purchases * 1.1)::DECIMAL(24, 3) AS purchases_target,
       (m.total_revenue - revenue_target) / nullif(revenue_target, 0) AS revenue_gap,
       (m.total_profit - profit_target) / nullif(profit_target, 0) AS profit_gap,
       (m.total_purchases - purchases_target) / nullif(purchases_target, 0) AS purchases_gap
FROM months AS m LEFT JOIN months AS p ON p.month + INTERVAL 1 MONTH = m.month
