-- The frequency summary with sample and patient attributes, for counts whose sample and patient exist.
WITH t AS (SELECT sample_id, CAST(SUM(count) AS BIGINT) AS total_count FROM cell_counts GROUP BY sample_id),
f AS (
  SELECT c.id, c.sample_id, c.population, c.count, t.total_count,
         CASE WHEN t.total_count = 0 THEN NULL
              ELSE sign(c.count) * sign(t.total_count)
                   * ((20000 * abs(c.count) + abs(t.total_count)) // (2 * abs(t.total_count))) / 100::DOUBLE
         END AS percentage
  FROM cell_counts c JOIN t ON c.sample_id = t.sample_id)
SELECT f.*, s.treatment, s.response, s.sample_type, p.indication
FROM f JOIN samples s ON f.sample_id = s.sample_id JOIN patients p ON s.patient_id = p.patient_id
