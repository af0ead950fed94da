-- Rows, samples and cells per stored population text.
SELECT population, COUNT(*) AS n_rows, COUNT(DISTINCT sample_id) AS n_samples,
       CAST(SUM(count) AS BIGINT) AS total_count
FROM cell_counts GROUP BY population
