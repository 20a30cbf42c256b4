SELECT sum(amount_paid)::DECIMAL(22, 2) AS total_revenue,
       sum(cogs_per_sale)::DECIMAL(22, 2) AS total_cost,
       sum(profit)::DECIMAL(22, 2) AS total_profit,
       total_profit / nullif(total_revenue, 0) AS profit_margin,
       count(*) AS total_purchases,
       (SELECT avg(rating) FROM assessments) AS average_rating,
       (SELECT nullif(avg((n > 1)::INT), 0)
        FROM (SELECT count(*) AS n FROM purchases GROUP BY customer_id)) AS repeat_purchase_rate,
       (SELECT avg(m.repeat_purchase_rate) FROM ${monthly_retention} AS m)
           AS avg_monthly_repeat_purchase_rate
FROM ${sales}
