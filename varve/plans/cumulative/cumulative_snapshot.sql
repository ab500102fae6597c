-- The cumulative table.
-- uses: static_attributes, running_history, yearly_states
SELECT a.*, h.fiscal_data, s.* EXCLUDE (customer_id)
FROM yearly_states s
JOIN static_attributes a ON a.customer_id = s.customer_id
JOIN running_history h ON h.customer_id = s.customer_id AND h.fiscal_period = s.current_fiscal_year
