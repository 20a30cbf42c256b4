-- All measures by quarter and segment. Rows with shift 1 are dated a month later.
WITH members AS ${customer_segments},
bought AS (
    SELECT * EXCLUDE (quarter), month + to_months(shift) AS moved,
           strftime(moved, '%Y-Q') || quarter(moved) AS quarter
    FROM ${sales} LEFT JOIN members USING (customer_id), unnest([0, 1]) AS t(shift)
    WHERE shift = 0 OR month IS NOT NULL
), sold AS (
    SELECT [quarter, segment] AS cell, shift, sum(paid)::DECIMAL(22, 2) AS revenue,
           sum(cogs)::DECIMAL(22, 2) AS cost, sum(earned)::DECIMAL(22, 2) AS profit,
           sum(n)::BIGINT AS orders, nullif(count(*) FILTER (n > 1), 0) AS repeaters,
           count(*) FILTER (n = 1) AS one_timers, repeaters / count(*) AS rate
    FROM (SELECT quarter, segment, shift, sum(amount_paid) AS paid, sum(cogs_per_sale) AS cogs,
                 sum(profit) AS earned, count(*) AS n
          FROM bought GROUP BY quarter, segment, shift, customer_id)
    GROUP BY cell, shift
), monthly AS (
    SELECT cell, avg(rate) AS rate
    FROM (SELECT cell, nullif(avg((n > 1)::INT), 0) AS rate
          FROM (SELECT [quarter, segment] AS cell, month, count(*) AS n FROM bought
                WHERE shift = 0 AND month IS NOT NULL GROUP BY cell, month, customer_id)
          GROUP BY cell, month)
    GROUP BY cell
), rated AS (
    SELECT [strftime(moved, '%Y-Q') || quarter(moved), segment] AS cell, shift,
           avg(rating) AS rating
    FROM (SELECT *, completion_date + to_months(shift) AS moved
          FROM assessments LEFT JOIN members USING (customer_id), unnest([0, 1]) AS t(shift))
    WHERE shift = 0 OR moved IS NOT NULL GROUP BY ALL
), platform AS (
    SELECT strftime(login_date, '%Y-Q') || quarter(login_date) AS quarter,
           sum(login_duration) / count(DISTINCT login_id) AS platform_avg_session_duration,
           count(*) / count(DISTINCT [customer_id]) AS platform_avg_logins_per_user
    FROM logins GROUP BY ALL
), cells AS (
    SELECT cell FROM sold UNION SELECT cell FROM rated
)
SELECT c.cell[1] AS quarter, c.cell[2] AS segment,
       s.revenue AS total_revenue, s.cost AS total_cost, s.profit AS total_profit,
       s.profit / nullif(s.revenue, 0) AS profit_margin, s.orders AS total_purchases,
       s.repeaters AS returning_customers, s.one_timers AS new_customers,
       s.rate AS repeat_purchase_rate,
       p.revenue AS previous_month_revenue, p.profit AS previous_month_profit,
       p.orders AS previous_month_purchases, p.one_timers AS previous_month_new_customers,
       p.rate AS previous_month_repeat_purchase_rate,
       (p.revenue * 1.1)::DECIMAL(24, 3) AS revenue_target,
       (p.profit * 1.1)::DECIMAL(24, 3) AS profit_target,
       (p.orders * 1.1)::DECIMAL(24, 3) AS purchases_target,
       monthly.rate AS avg_monthly_repeat_purchase_rate,
       r.rating AS average_rating, q.rating AS previous_month_average_rating,
       card.* EXCLUDE (segment, customers), platform.* EXCLUDE (quarter)
FROM cells AS c
LEFT JOIN sold AS s ON s.cell = c.cell AND s.shift = 0
LEFT JOIN sold AS p ON p.cell = c.cell AND p.shift = 1
LEFT JOIN rated AS r ON r.cell = c.cell AND r.shift = 0
LEFT JOIN rated AS q ON q.cell = c.cell AND q.shift = 1
LEFT JOIN monthly ON monthly.cell = c.cell
LEFT JOIN ${segment_scorecard} AS card ON card.segment = c.cell[2]
LEFT JOIN platform ON platform.quarter IS NOT DISTINCT FROM c.cell[1]
