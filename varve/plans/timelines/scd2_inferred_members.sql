-- The runs of customer years that have postings but no covering version.
-- uses: ledger_years, scd2_expand_to_years, stored_generation
WITH orphaned AS (
    SELECT *, fiscal_period - rank() OVER (PARTITION BY customer_id ORDER BY fiscal_period) AS run
    FROM ledger_years f
    ANTI JOIN scd2_expand_to_years s
        ON s.customer_id = f.customer_id AND fiscal_year = fiscal_period
    WHERE fiscal_period BETWEEN 1996 AND 2021
)
SELECT customer_id, min(fiscal_period) AS start_fiscal_year, max(fiscal_period) AS end_fiscal_year,
       sum(total_count)::BIGINT AS n_postings,
       CASE
           WHEN customer_id IN (SELECT customer_id FROM stored_generation) THEN 'uncovered_years'
           ELSE 'unknown_customer'
       END AS reason
FROM orphaned
GROUP BY customer_id, run
