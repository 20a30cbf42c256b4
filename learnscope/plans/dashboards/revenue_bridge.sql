WITH spend AS (
    SELECT customer_id, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(amount_paid), 0) AS spent
    FROM purchases WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM spend
), steps AS (
    SELECT segment, month, spent, lag(spent) OVER life AS before,
           count(spent) OVER life AS active_months,
           coalesce(spent, 0) - coalesce(before, 0) AS change
    FROM ${customer_segments} CROSS JOIN months LEFT JOIN spend USING (customer_id, month)
    WINDOW life AS (PARTITION BY customer_id ORDER BY month)
), sums AS (
    SELECT segment, month, sum(before) AS previous_revenue,
           sum(change) FILTER (spent IS NOT NULL AND active_months = 1) AS first_time,
           sum(change) FILTER (before IS NULL AND active_months > 1) AS came_back,
           sum(change) FILTER (spent > before) AS spent_more,
           sum(change) FILTER (spent < before) AS spent_less,
           sum(change) FILTER (spent IS NULL) AS stopped,
           sum(spent) AS revenue
    FROM steps GROUP BY ALL
)
SELECT segment, month, coalesce(COLUMNS(* EXCLUDE (segment, month)), 0)::DECIMAL(22, 2) FROM sums
