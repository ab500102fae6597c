-- The years of the series, with their number of fact rows.
SELECT y::INT AS fiscal_period,
       (SELECT count(*) FROM customer_fiscal_periods f WHERE f.fiscal_period = y) AS n_rows
FROM range(1996, 2023) AS years(y)
