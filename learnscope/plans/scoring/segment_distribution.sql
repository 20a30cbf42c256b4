WITH members AS ${customer_segments}
SELECT segment, count(*) AS segment_count,
       (100 * segment_count / (SELECT count(*) FROM members))
           ::DECIMAL(18, 10)::DECIMAL(5, 2) AS segment_percentage
FROM members GROUP BY segment
