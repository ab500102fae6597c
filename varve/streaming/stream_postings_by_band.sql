-- The final table is the batch point-in-time join, summed by month.
-- uses: postings_point_in_time_join
SELECT date_trunc('month', posted_at)::DATE AS posting_month, match_status = 'matched' AS matched,
       performance_category, count(*) AS n_postings,
       coalesce(sum(amount), 0)::DECIMAL(30, 7) AS total_amount
FROM postings_point_in_time_join
WHERE posted_at IS NOT NULL
GROUP BY ALL
