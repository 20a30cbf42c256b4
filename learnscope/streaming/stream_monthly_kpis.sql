SELECT month, total_purchases, total_revenue, total_profit, buyers, returning_customers
FROM ${monthly_vs_target} JOIN ${monthly_retention} USING (month)
WHERE total_purchases > 0
