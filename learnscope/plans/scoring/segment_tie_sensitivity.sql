WITH ranges AS (
    SELECT total_purchases, min(f_score) AS f_low, max(f_score) AS f_high
    FROM ${buyer_scores} GROUP BY ALL
), trials AS (
    SELECT * EXCLUDE (f_score, segment), f_score AS given_score, segment AS given_segment,
           unnest(range(f_low, f_high + 1)) AS f_score,
           0.75 AS champion_completion, 0.55 AS loyal_completion, 0.75 AS duration_factor
    FROM ${segment_customers} JOIN ranges USING (total_purchases)
)
SELECT customer_id, total_purchases, given_score AS f_score, given_segment AS segment,
       f_low, f_high, count(DISTINCT tried.segment)::INT AS possible_segments
FROM ${segment_rules} AS tried GROUP BY ALL
