WITH pauses AS (
    SELECT customer_id,
           purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date)
               AS gap
    FROM (SELECT DISTINCT customer_id, purchase_date FROM purchases)
)
SELECT segment, count(DISTINCT customer_id) FILTER (gap > 0) AS repeat_buyers, count(gap) AS gaps,
       avg(gap) AS avg_days, quantile_cont(gap, 0.5) AS median_days,
       quantile_cont(gap, 0.9) AS p90_days
FROM ${customer_segments} JOIN pauses USING (customer_id) GROUP BY segment
