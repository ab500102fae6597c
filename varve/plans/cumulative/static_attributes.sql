-- The greatest value of each text attribute per customer.
-- uses: valid_facts
SELECT customer_id, max(COLUMNS('^(dimension|source|country|registration)_'))
FROM valid_facts
GROUP BY customer_id
