SELECT segment, count(*) AS customers,
       avg(c.avg_completion_rate) AS avg_completion_rate,
       1 - coalesce(avg(c.avg_completion_rate), 0) AS avg_miscompletion_rate,
       avg(days_since_last_purchase) AS avg_recency,
       avg(avg_rating) AS avg_segment_rating,
       5 - coalesce(avg_segment_rating, 0) AS avg_segment_rating_gap,
       avg(late_avg_duration) AS avg_session_duration
FROM ${segment_customers} AS c GROUP BY segment
