WITH changes AS (
    SELECT customer_id, as_of AS valid_from, segment FROM ${segment_snapshots}
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY as_of)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       segment, valid_to IS NULL AS is_current
FROM changes
