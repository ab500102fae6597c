-- The changes with a complete key and a known type, each once.
SELECT DISTINCT *
FROM fact_changes
WHERE customer_id IS NOT NULL AND fiscal_period IS NOT NULL AND change_type IN ('upsert', 'delete')
