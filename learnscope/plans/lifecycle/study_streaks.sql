WITH numbered AS (
    SELECT *, login_date - row_number() OVER (PARTITION BY customer_id ORDER BY login_date)::INT
                  AS run
    FROM ${study_days}
), runs AS (
    SELECT customer_id, count(*) AS length, min(login_date) AS first_day,
           first_day - lag(max(login_date)) OVER (PARTITION BY customer_id ORDER BY run) - 1
               AS break
    FROM numbered GROUP BY customer_id, run
)
SELECT customer_id, sum(length)::BIGINT AS active_days, count(*) AS streaks,
       max(length)::INT AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_streak_start,
       coalesce(max(break), 0)::INT AS longest_break
FROM runs GROUP BY customer_id
