WITH counts AS (
    SELECT * FROM ${null_audit}
    UNION ALL SELECT 'logins_before_joining', count(*) FROM ${logins_before_joining}
    UNION ALL SELECT 'completions_before_purchase', count(*) FROM ${completions_before_purchase}
    UNION ALL SELECT 'orphan_logins', count(*) FROM ${orphan_logins}
    UNION ALL SELECT 'orphan_assessments', count(*) FROM ${orphan_assessments}
)
SELECT *,
       CASE WHEN check_name IN ('rating_nulls', 'completion_date_nulls') THEN 'info'
            WHEN row_count = 0 THEN 'pass'
            ELSE 'fail' END AS status
FROM counts
