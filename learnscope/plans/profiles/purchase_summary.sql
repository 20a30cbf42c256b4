SELECT count(DISTINCT customer_id) AS total_customers,
       count(*) AS total_purchases,
       -- Half away from zero, in whole cents.
       (((sum(amount_paid) * 200)::HUGEINT + sign(sum(amount_paid)) * count(amount_paid))
           // (2 * count(amount_paid)) * 0.01)::DECIMAL(12, 2) AS avg_order_value,
       min(purchase_date) AS first_purchase,
       max(purchase_date) AS last_purchase
FROM purchases
