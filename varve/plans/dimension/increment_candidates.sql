-- Each 2022 snapshot as the version `offered`, beside each open version `held` of its customer.
-- `differs` is the null-safe verdict, and `known_to_differ` SQL's three-valued one.
-- uses: scd2_open_versions
SELECT customer_id,
       if(v.customer_id IS NULL, NULL, struct_pack(
           v.performance_category, v.is_currently_active, v.start_fiscal_year, v.end_fiscal_year
       )) AS held,
       struct_pack(
           s.performance_category, s.is_currently_active,
           start_fiscal_year := 2022, end_fiscal_year := 2022
       ) AS offered,
       held IS NOT NULL AND (
           s.performance_category IS DISTINCT FROM v.performance_category
           OR s.is_currently_active IS DISTINCT FROM v.is_currently_active
       ) AS differs,
       NOT (
           s.performance_category = v.performance_category
           AND s.is_currently_active = v.is_currently_active
       ) AS known_to_differ
FROM incoming_snapshots s
LEFT JOIN scd2_open_versions v USING (customer_id)
WHERE s.current_fiscal_year = 2022
