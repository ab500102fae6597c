-- The attributes with several values for one customer.
SELECT customer_id, attribute, count(DISTINCT value) AS n_values, max(value) AS greatest_value,
       last(value ORDER BY fiscal_period, value) AS latest_value,
       greatest_value <> latest_value AS differs
FROM (
    UNPIVOT customer_fiscal_periods
    ON COLUMNS('^(dimension|source|country|registration)_') INTO NAME attribute VALUE value
)
WHERE customer_id IS NOT NULL AND fiscal_period IS NOT NULL
GROUP BY customer_id, attribute
HAVING n_values > 1
