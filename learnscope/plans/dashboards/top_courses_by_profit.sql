SELECT row_number() OVER (ORDER BY sum(profit) DESC NULLS LAST, course_id)::INT AS position,
       course_id, course_name, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM ${sales} SEMI JOIN courses USING (course_id)
GROUP BY course_id, course_name
QUALIFY position <= 5
