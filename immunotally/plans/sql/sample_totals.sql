-- Each count row with the sum of its sample's counts.
SELECT id, sample_id, CAST(SUM(count) OVER (PARTITION BY sample_id) AS BIGINT) AS total_count FROM cell_counts
