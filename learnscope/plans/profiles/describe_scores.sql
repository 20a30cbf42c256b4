-- Values are taken in hundredths, where a half is exact in floating point.
WITH scores AS (
    SELECT column_name, (if(column_name = 'rating', rating, completion_rate) * 100)::DOUBLE AS value
    FROM unnest(['completion_rate', 'rating']) AS t(column_name) LEFT JOIN assessments ON true
), figures AS (
    SELECT column_name, count(value) AS count, avg(value) AS mean,
           round(stddev_samp(value), 9) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS max
    FROM scores GROUP BY ALL
)
SELECT column_name, count,
       (round_even(COLUMNS(* EXCLUDE (column_name, count)), 0) / 100)::DECIMAL(5, 2)
FROM figures
