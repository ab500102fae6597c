-- Taking over the cumulative table changes no row.
FROM customer_snapshots
