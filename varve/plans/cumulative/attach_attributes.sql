-- The running histories with the static attributes.
-- uses: running_history, static_attributes
FROM running_history
JOIN static_attributes USING (customer_id)
