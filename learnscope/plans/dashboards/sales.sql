-- Purchases with their course, period and profit; one unknown side of the profit counts as 0.
SELECT *, date_trunc('month', purchase_date)::DATE AS month,
       strftime(purchase_date, '%Y-Q') || quarter(purchase_date) AS quarter,
       coalesce(amount_paid - cogs_per_sale, amount_paid, -cogs_per_sale) AS profit
FROM purchases LEFT JOIN courses USING (course_id)
