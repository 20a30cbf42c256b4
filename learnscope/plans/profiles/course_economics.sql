SELECT course_id, course_name, course_category, course_price,
       ((course_price - cogs_per_sale) / nullif(course_price, 0))
           ::DECIMAL(30, 10)::DECIMAL(16, 2) AS margin_pct,
       (course_price - cogs_per_sale)::DECIMAL(13, 2) AS profit_per_sale,
       cogs_per_sale
FROM courses
