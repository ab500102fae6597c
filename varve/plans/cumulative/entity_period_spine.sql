-- Each customer's years in the series.
-- uses: first_period
SELECT *, unnest(range(greatest(first_fiscal_period, 1996), 2023))::INT AS fiscal_period
FROM first_period
