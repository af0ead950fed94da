-- Each patient's percentage among those of healthy donors, compared pair by pair.
WITH t AS (SELECT sample_id, CAST(SUM(count) AS BIGINT) AS total_count FROM cell_counts GROUP BY sample_id),
a AS (
  SELECT c.id, c.sample_id, c.population, s.sample_type, p.indication,
         CASE WHEN t.total_count = 0 THEN NULL
              ELSE sign(c.count) * sign(t.total_count)
                   * ((20000 * abs(c.count) + abs(t.total_count)) // (2 * abs(t.total_count))) / 100::DOUBLE
         END AS percentage
  FROM cell_counts c JOIN t ON c.sample_id = t.sample_id
  JOIN samples s ON c.sample_id = s.sample_id JOIN patients p ON s.patient_id = p.patient_id),
donors AS (SELECT population, sample_type, percentage FROM a WHERE indication = 'healthy' AND percentage IS NOT NULL),
v AS (SELECT DISTINCT population, sample_type, percentage FROM a WHERE indication IS DISTINCT FROM 'healthy'),
placed AS (
  SELECT v.population, v.sample_type, v.percentage, COUNT(d.percentage) AS n_reference,
         CASE WHEN v.percentage IS NOT NULL AND COUNT(d.percentage) > 0
              THEN 100 * (COUNT(*) FILTER (d.percentage < v.percentage) + 0.5::DOUBLE * COUNT(*) FILTER (d.percentage = v.percentage))
                   / COUNT(d.percentage)
         END AS percentile
  FROM v LEFT JOIN donors d ON d.population = v.population AND d.sample_type IS NOT DISTINCT FROM v.sample_type
  GROUP BY v.population, v.sample_type, v.percentage)
SELECT a.id, a.sample_id, a.population, a.sample_type, a.indication, a.percentage, placed.n_reference, placed.percentile,
       CASE WHEN percentile < 2.5 THEN 'low' WHEN percentile > 97.5 THEN 'high' WHEN percentile IS NOT NULL THEN 'normal' END AS position
FROM a JOIN placed ON a.population = placed.population AND a.sample_type IS NOT DISTINCT FROM placed.sample_type
                  AND a.percentage IS NOT DISTINCT FROM placed.percentage
WHERE a.indication IS DISTINCT FROM 'healthy'
