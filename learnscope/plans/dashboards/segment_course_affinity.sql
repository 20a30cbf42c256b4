WITH members AS ${customer_segments},
sizes AS (SELECT segment, count(*) AS size FROM members GROUP BY ALL),
overall AS (
    SELECT course_id, count(DISTINCT customer_id) / (SELECT count(*) FROM members) AS share
    FROM purchases GROUP BY course_id
)
SELECT segment, course_id, count(DISTINCT customer_id) AS buyers, buyers / size AS reach,
       reach / share AS lift
FROM purchases JOIN members USING (customer_id) JOIN sizes USING (segment)
JOIN overall USING (course_id)
GROUP BY segment, course_id, size, share
