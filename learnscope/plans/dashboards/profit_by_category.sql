SELECT course_category, sum(profit)::DECIMAL(22, 2) AS total_profit,
       total_profit / nullif(sum(total_profit) OVER (), 0) AS profit_share
FROM ${sales} GROUP BY course_category
