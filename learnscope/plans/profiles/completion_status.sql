SELECT if(completion_date IS NULL, 'Incomplete', 'Completed') AS status, count(*) AS count
FROM assessments GROUP BY ALL
