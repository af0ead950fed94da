-- One row per sample: total and each panel population's exact percentage.
WITH per AS (SELECT sample_id, population, SUM(count) AS n FROM cell_counts GROUP BY sample_id, population),
t AS (SELECT sample_id, CAST(SUM(n) AS BIGINT) AS total_count FROM per GROUP BY sample_id),
pct AS (
  SELECT per.sample_id, per.population,
         CASE WHEN t.total_count = 0 THEN NULL
              ELSE sign(per.n) * sign(t.total_count)
                   * ((20000 * abs(per.n) + abs(t.total_count)) // (2 * abs(t.total_count))) / 100::DOUBLE
         END AS p
  FROM per JOIN t ON per.sample_id IS NOT DISTINCT FROM t.sample_id)
SELECT t.sample_id, t.total_count,
       MAX(p) FILTER (WHERE population = 'b_cell') AS b_cell,
       MAX(p) FILTER (WHERE population = 'cd8_t_cell') AS cd8_t_cell,
       MAX(p) FILTER (WHERE population = 'cd4_t_cell') AS cd4_t_cell,
       MAX(p) FILTER (WHERE population = 'nk_cell') AS nk_cell,
       MAX(p) FILTER (WHERE population = 'monocyte') AS monocyte
FROM t LEFT JOIN pct ON t.sample_id IS NOT DISTINCT FROM pct.sample_id
GROUP BY t.sample_id, t.total_count
