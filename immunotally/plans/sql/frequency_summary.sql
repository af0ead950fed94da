-- Each count row's exact percentage of its sample's total (all rows of the sample).
WITH t AS (SELECT sample_id, CAST(SUM(count) AS BIGINT) AS total_count FROM cell_counts GROUP BY sample_id)
SELECT c.id, c.sample_id, c.population, c.count, t.total_count,
       CASE WHEN t.total_count = 0 THEN NULL
            ELSE sign(c.count) * sign(t.total_count)
                 * ((20000 * abs(c.count) + abs(t.total_count)) // (2 * abs(t.total_count))) / 100::DOUBLE
       END AS percentage
FROM cell_counts c JOIN t ON c.sample_id IS NOT DISTINCT FROM t.sample_id
