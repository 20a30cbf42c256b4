WITH snapshots AS ${segment_snapshots}
SELECT s.as_of, p.segment AS from_segment, s.segment AS to_segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY s.as_of, p.segment) AS share
FROM snapshots AS s
LEFT JOIN snapshots AS p
       ON p.customer_id = s.customer_id AND last_day(p.as_of + INTERVAL 3 MONTH) = s.as_of
GROUP BY s.as_of, p.segment, s.segment
