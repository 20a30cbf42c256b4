WITH RECURSIVE migration AS MATERIALIZED ${segment_migration},
names AS (
    SELECT unnest(['Champion', 'Collector', 'At Risk', 'Loyal', 'New', 'Hibernating']) AS segment
), chances AS MATERIALIZED (
    SELECT a.segment AS origin, b.segment AS destination,
           coalesce(sum(if(to_segment = b.segment, customers, 0)) / sum(customers),
                    (a.segment = b.segment)::INT) AS chance
    FROM names AS b, names AS a LEFT JOIN migration ON from_segment = a.segment
    GROUP BY a.segment, b.segment
), ahead AS (
    SELECT 0 AS quarters_ahead, segment, coalesce(sum(customers), 0)::DOUBLE AS expected_customers
    FROM names LEFT JOIN migration ON to_segment = segment AND as_of = DATE '2024-12-31'
    GROUP BY segment
    UNION ALL
    SELECT quarters_ahead + 1, destination, sum(expected_customers * chance)
    FROM ahead JOIN chances ON origin = segment
    WHERE quarters_ahead < 8 GROUP BY quarters_ahead, destination
)
SELECT * FROM ahead
