-- The states of the last year.
-- uses: yearly_states
SELECT * EXCLUDE (years_since_last_activity, current_fiscal_year)
FROM yearly_states
WHERE current_fiscal_year = 2022
