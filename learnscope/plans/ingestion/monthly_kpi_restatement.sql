WITH versions AS (
    SELECT *, false AS is_after FROM purchases UNION ALL SELECT *, true FROM ${merged_purchases}
)
SELECT date_trunc('month', purchase_date)::DATE AS month,
       count(*) FILTER (NOT is_after) AS purchases_before,
       count(*) FILTER (is_after) AS purchases_after,
       coalesce(sum(amount_paid) FILTER (NOT is_after), 0)::DECIMAL(22, 2) AS revenue_before,
       coalesce(sum(amount_paid) FILTER (is_after), 0)::DECIMAL(22, 2) AS revenue_after,
       purchases_before <> purchases_after OR revenue_before <> revenue_after AS restated
FROM versions GROUP BY month
