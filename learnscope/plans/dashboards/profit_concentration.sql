WITH buyers AS (
    SELECT coalesce(sum(profit), 0) AS earned,
           ntile(100) OVER (ORDER BY earned DESC, customer_id)::INT AS percentile
    FROM ${sales} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT percentile, count(*) AS customers, min(earned)::DECIMAL(22, 2) AS min_profit,
       sum(earned)::DECIMAL(22, 2) AS total_profit,
       sum(total_profit) OVER (ORDER BY percentile) / nullif(sum(total_profit) OVER (), 0)
           AS cumulative_share
FROM buyers GROUP BY percentile
