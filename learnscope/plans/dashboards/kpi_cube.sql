WITH buyers AS (
    SELECT concat_ws(',', if(grouping(quarter) = 0, 'quarter', NULL),
                     if(grouping(course_category) = 0, 'course_category', NULL),
                     if(grouping(segment) = 0, 'segment', NULL)) AS subset,
           quarter, course_category, segment, sum(amount_paid) AS revenue,
           sum(cogs_per_sale) AS cost, sum(profit) AS earned, count(*) AS n
    FROM ${sales} LEFT JOIN ${customer_segments} USING (customer_id)
    GROUP BY customer_id, CUBE (quarter, course_category, segment)
)
SELECT if(subset = '', 'all', subset) AS grouped_by, quarter, course_category, segment,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue, sum(cost)::DECIMAL(22, 2) AS total_cost,
       sum(earned)::DECIMAL(22, 2) AS total_profit,
       total_profit / nullif(total_revenue, 0) AS profit_margin,
       sum(n)::BIGINT AS total_purchases,
       nullif(count(*) FILTER (n > 1), 0) AS returning_customers,
       count(*) FILTER (n = 1) AS new_customers,
       returning_customers / count(*) AS repeat_purchase_rate
FROM buyers GROUP BY subset, quarter, course_category, segment
