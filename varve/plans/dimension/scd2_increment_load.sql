-- Generation 2022 by SQL's three-valued comparison.
-- uses: scd2_closed_versions, increment_candidates
SELECT *, 2022 AS current_fiscal_year
FROM (
    FROM scd2_closed_versions
    UNION ALL
    SELECT customer_id, held.* REPLACE (if(known_to_differ, 2021, 2022) AS end_fiscal_year)
    FROM increment_candidates
    WHERE known_to_differ IS NOT NULL
    UNION ALL
    SELECT customer_id, offered.*
    FROM increment_candidates
    WHERE held IS NULL OR known_to_differ
)
