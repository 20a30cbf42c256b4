-- Each quarter end runs the ordinary segmentation on its own rows, with the purchase dates moved
-- so that the quarter end falls on the ordinary as-of date.
WITH all_purchases AS (FROM purchases), all_assessments AS (FROM assessments),
all_logins AS (FROM logins),
quarter_ends AS (
    SELECT last_day(DATE '2022-03-01' + to_months(3 * n::INT)) AS as_of FROM range(12) AS t(n)
)
SELECT as_of, customer_id, r_score, f_score, m_score, segment
FROM quarter_ends, LATERAL (
    WITH purchases AS (
        SELECT * REPLACE (purchase_date + (DATE '2024-12-31' - as_of)::INT AS purchase_date)
        FROM all_purchases AS p WHERE p.purchase_date <= as_of
    ), assessments AS (
        FROM all_assessments SEMI JOIN purchases USING (customer_id, course_id)
    ), logins AS (
        FROM all_logins WHERE login_date <= as_of
    )
    FROM ${segment_customers}
)
