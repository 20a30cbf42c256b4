WITH settings AS (
    SELECT * FROM unnest([0.70, 0.75, 0.80]) AS a(champion_completion),
                  unnest([0.50, 0.55, 0.60]) AS b(loyal_completion),
                  unnest([0.70, 0.75, 0.80]) AS c(duration_factor)
), trials AS (
    SELECT * EXCLUDE (segment), segment AS standard FROM ${segment_customers}, settings
), cells AS (
    SELECT * FROM settings,
        unnest(['Champion', 'Collector', 'At Risk', 'Loyal', 'New', 'Hibernating']) AS s(segment)
)
SELECT cells.*, count(standard) AS customers, count(*) FILTER (standard <> segment) AS moved_in
FROM cells
LEFT JOIN ${segment_rules} USING (champion_completion, loyal_completion, duration_factor, segment)
GROUP BY ALL
