SELECT row_number() OVER (ORDER BY round(avg(rating), 12) DESC NULLS LAST, course_id)::INT
           AS position,
       course_id, course_name, count(rating) AS ratings, avg(rating) AS average_rating
FROM courses JOIN assessments USING (course_id)
GROUP BY course_id, course_name
QUALIFY position <= 5
