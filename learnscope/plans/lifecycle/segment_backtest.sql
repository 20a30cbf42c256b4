WITH bought AS (
    SELECT customer_id, date_trunc('quarter', purchase_date)::DATE - 1 AS as_of, true AS bought,
           sum(profit) AS earned
    FROM ${sales} GROUP BY ALL
), studied AS (
    SELECT DISTINCT customer_id, date_trunc('quarter', login_date)::DATE - 1 AS as_of,
           true AS studied
    FROM logins
), outcomes AS (
    SELECT as_of, segment, count(*) AS customers, count(bought) AS buyers,
           count(studied) AS learners, coalesce(sum(earned), 0)::DECIMAL(22, 2) AS profit
    FROM ${segment_snapshots}
    LEFT JOIN bought AS b USING (customer_id, as_of)
    LEFT JOIN studied AS s USING (customer_id, as_of)
    WHERE as_of <= DATE '2024-09-30' GROUP BY ALL
)
SELECT *, buyers / customers AS buyer_rate, learners / customers AS learner_rate,
       profit / customers AS profit_per_customer,
       buyer_rate / nullif(sum(buyers) OVER day / sum(customers) OVER day, 0) AS buyer_lift
FROM outcomes WINDOW day AS (PARTITION BY as_of)
