-- Samples whose counts sum to exactly zero.
SELECT sample_id, COUNT(*) AS n_rows FROM cell_counts GROUP BY sample_id HAVING SUM(count) = 0
