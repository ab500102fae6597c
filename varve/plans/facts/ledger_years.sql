-- The ledger per customer and year, with exact totals.
SELECT customer_id, year(posted_at)::INT AS fiscal_period, count(*) AS total_count,
       max(amount) AS measure_1, sum(amount)::DECIMAL(30, 7) AS measure_2, min(amount) AS measure_3,
       max(dimension_1) AS dimension_1, max(source_system) AS source_system,
       max(country_of_origin) AS country_of_origin
FROM (SELECT DISTINCT * FROM customer_postings)
WHERE customer_id IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL
