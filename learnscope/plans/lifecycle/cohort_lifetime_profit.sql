WITH aged AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, month) AS months_since
    FROM ${sales} WHERE customer_id IS NOT NULL AND month IS NOT NULL
), cells AS (
    SELECT cohort_month,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM aged)) + 1))::INT
               AS months_since,
           buyers
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS buyers FROM aged GROUP BY ALL)
), earned AS (
    SELECT cells.*, coalesce(sum(aged.profit), 0)::DECIMAL(22, 2) AS profit
    FROM cells LEFT JOIN aged USING (cohort_month, months_since) GROUP BY ALL
)
SELECT *, sum(profit) OVER (PARTITION BY cohort_month ORDER BY months_since)::DECIMAL(22, 2)
              AS cumulative_profit,
       cumulative_profit / buyers AS cumulative_profit_per_buyer
FROM earned
