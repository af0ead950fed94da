-- The cohort's panel rows in the 'yes' and 'no' arms.
WITH t AS (SELECT sample_id, CAST(SUM(count) AS BIGINT) AS total_count FROM cell_counts GROUP BY sample_id)
SELECT c.id, c.sample_id, c.population, s.response,
       CASE WHEN t.total_count = 0 THEN NULL
            ELSE sign(c.count) * sign(t.total_count)
                 * ((20000 * abs(c.count) + abs(t.total_count)) // (2 * abs(t.total_count))) / 100::DOUBLE
       END AS percentage
FROM cell_counts c JOIN t ON c.sample_id = t.sample_id
JOIN samples s ON c.sample_id = s.sample_id JOIN patients p ON s.patient_id = p.patient_id
WHERE p.indication = 'melanoma' AND s.treatment = 'miraclib' AND s.sample_type = 'PBMC'
  AND s.response IN ('yes', 'no')
  AND c.population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte')
