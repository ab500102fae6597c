-- Each posting with the latest-starting version that holds its year.
-- uses: stored_generation
SELECT DISTINCT ON (posting_id)
       posting_id, p.customer_id, posted_at, amount,
       start_fiscal_year, performance_category, is_currently_active,
       CASE
           WHEN p.customer_id IS NULL OR posted_at IS NULL THEN 'no_key'
           WHEN v.customer_id IS NULL THEN 'no_version'
           ELSE 'matched'
       END AS match_status
FROM customer_postings p
LEFT JOIN stored_generation v
    ON v.customer_id = p.customer_id
   AND if(year(posted_at) > 2021, 2021, year(posted_at))
       BETWEEN start_fiscal_year AND end_fiscal_year
ORDER BY start_fiscal_year DESC
