-- The problems of each version, found by holding it against all other sound ones of its customer.
-- uses: stored_generation
WITH sound AS (
    SELECT customer_id, start_fiscal_year AS s, end_fiscal_year AS e,
           struct_pack(performance_category, is_currently_active) AS state
    FROM stored_generation
    WHERE e BETWEEN s AND 2021
), compared AS (
    SELECT v.*,
           max(o.e) FILTER (o.s < v.s) AS reach,
           arg_max(o, o.s) FILTER (o.s < v.s) AS preceding,
           max(o.e) FILTER (o.s > v.s) AS later_reach
    FROM sound v
    JOIN sound o USING (customer_id)
    GROUP BY ALL
), findings AS (
    SELECT customer_id, s AS start_fiscal_year, unnest([
        if(s <= reach, 'overlap', NULL),
        if(s > reach + 1, 'gap', NULL),
        if(preceding.e + 1 = s AND preceding.state IS NOT DISTINCT FROM state, 'unmerged', NULL),
        if(e = 2021 AND later_reach = 2021, 'extra_open', NULL)
    ]) AS problem
    FROM compared
    UNION ALL
    SELECT customer_id, start_fiscal_year,
           if(current_fiscal_year = 2021, 'bad_range', 'stale_stamp')
    FROM customers_scd v
    ANTI JOIN sound ON sound.customer_id = v.customer_id AND s = start_fiscal_year
)
FROM findings
WHERE problem IS NOT NULL
