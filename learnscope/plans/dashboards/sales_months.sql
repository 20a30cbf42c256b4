SELECT unnest(generate_series(date_trunc('month', min(purchase_date))::DATE, max(purchase_date),
                              INTERVAL 1 MONTH))::DATE AS month
FROM purchases
