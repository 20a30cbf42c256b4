SELECT course_id, len(minutes) AS sessions, minutes[(sessions * 50 + 99) // 100] AS p50,
       minutes[(sessions * 90 + 99) // 100] AS p90, minutes[(sessions * 99 + 99) // 100] AS p99
FROM (SELECT course_id, list(login_duration ORDER BY login_duration) AS minutes
      FROM logins WHERE login_duration IS NOT NULL GROUP BY course_id)
