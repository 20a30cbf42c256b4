-- Means pass through ten places, which turns a float near a half into the exact half.
SELECT customer_id,
       avg(completion_rate)::DECIMAL(18, 10)::DECIMAL(3, 2) AS avg_completion_rate,
       avg(rating)::DECIMAL(18, 10)::DECIMAL(3, 2) AS avg_rating
FROM assessments GROUP BY ALL
