WITH buyers AS (
    SELECT list_sort(list(DISTINCT purchase_date)) AS visits FROM purchases
    WHERE customer_id IS NOT NULL AND purchase_date <= DATE '2024-12-31' GROUP BY customer_id
), steps AS (
    SELECT year(visits[1])::INT AS cohort_year,
           (coalesce(visits[2], DATE '2024-12-31') - visits[1])::INT AS days,
           sum(count(*)) OVER (PARTITION BY cohort_year ORDER BY days DESC)::BIGINT AS at_risk,
           count(visits[2]) AS repurchased, count(*) - repurchased AS censored
    FROM buyers GROUP BY cohort_year, days
)
SELECT *,
       product(1 - repurchased / at_risk) OVER (PARTITION BY cohort_year ORDER BY days) AS survival
FROM steps
