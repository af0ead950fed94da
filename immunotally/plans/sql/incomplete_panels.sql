-- Samples lacking a panel population or holding a population more than once.
WITH per AS (SELECT sample_id, population, COUNT(*) AS n FROM cell_counts GROUP BY sample_id, population),
panel AS (SELECT * FROM (VALUES ('b_cell', 0), ('cd8_t_cell', 1), ('cd4_t_cell', 2), ('nk_cell', 3), ('monocyte', 4))
          AS v(population, pos)),
s AS (SELECT sample_id, CAST(SUM(n) AS BIGINT) AS n_rows,
             list_sort(list(population) FILTER (WHERE n >= 2)) AS repeated
      FROM per GROUP BY sample_id),
m AS (SELECT s.sample_id,
             list(panel.population ORDER BY panel.pos) FILTER (
               WHERE NOT EXISTS (SELECT 1 FROM per WHERE per.sample_id IS NOT DISTINCT FROM s.sample_id
                                 AND per.population = panel.population)) AS missing
      FROM s, panel GROUP BY s.sample_id)
SELECT s.sample_id, s.n_rows, coalesce(m.missing, []::VARCHAR[]) AS missing,
       coalesce(s.repeated, []::VARCHAR[]) AS repeated
FROM s JOIN m ON s.sample_id IS NOT DISTINCT FROM m.sample_id
WHERE len(coalesce(m.missing, [])) > 0 OR len(coalesce(s.repeated, [])) > 0
