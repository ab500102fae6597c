-- Each customer's earliest fact.
-- uses: valid_facts
SELECT DISTINCT ON (customer_id) customer_id, fiscal_period AS first_fiscal_period
FROM valid_facts
ORDER BY fiscal_period
