WITH merged AS MATERIALIZED ${merged_purchases}
SELECT * FROM (WITH purchases AS (FROM merged) FROM ${rfm_scoring})
