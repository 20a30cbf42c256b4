WITH figures AS (
    SELECT strftime(login_date, '%Y-Q') || quarter(login_date) AS quarter, course_category, segment,
           grouping(segment) = 1 AS is_platform,
           sum(login_duration) / count(DISTINCT login_id) AS session_duration,
           count(*) / count(DISTINCT [customer_id]) AS logins_per_user
    FROM logins LEFT JOIN courses USING (course_id)
    LEFT JOIN ${customer_segments} USING (customer_id)
    GROUP BY quarter, course_category, ROLLUP (segment)
)
SELECT s.* EXCLUDE (is_platform), p.session_duration AS platform_avg_session_duration,
       p.logins_per_user AS platform_avg_logins_per_user
FROM figures AS s
JOIN figures AS p ON p.is_platform AND p.quarter IS NOT DISTINCT FROM s.quarter
                 AND p.course_category IS NOT DISTINCT FROM s.course_category
WHERE s.segment IS NOT NULL
