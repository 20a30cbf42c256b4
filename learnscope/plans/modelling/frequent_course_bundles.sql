-- Frequent sets grow one course at a time, each with the customers who own all of it.
WITH RECURSIVE owned AS (
    SELECT DISTINCT customer_id, course_id FROM purchases WHERE customer_id || course_id IS NOT NULL
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS owners,
           count(DISTINCT customer_id) OVER () AS everyone
    FROM owned QUALIFY owners >= greatest(5, ceil(everyone / 200))
), sets AS (
    SELECT customer_id, [course_id] AS course_ids, owners / everyone AS by_chance, everyone
    FROM singles
    UNION ALL
    SELECT customer_id, course_ids || [course_id], by_chance * owners / everyone, everyone
    FROM sets JOIN singles USING (customer_id, everyone)
    WHERE course_id > course_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY course_ids, course_id) >= greatest(5, ceil(everyone / 200))
)
SELECT course_ids, count(*) AS buyers, buyers / everyone AS support, support / by_chance AS lift
FROM sets WHERE len(course_ids) >= 2 GROUP BY course_ids, by_chance, everyone
