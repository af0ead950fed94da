-- Latest feed counts that differ from the stored counts of the same sample and population.
WITH l AS (SELECT sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g') AS population, arg_max(count, (recorded_at, record_id)) AS count,
         max(recorded_at) AS recorded_at, arg_max(record_id, (recorded_at, record_id)) AS record_id
  FROM count_feed WHERE count IS NOT NULL GROUP BY sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g')),
s AS (SELECT sample_id, population, CAST(SUM(count) AS BIGINT) AS stored_count FROM cell_counts
      GROUP BY sample_id, population)
SELECT l.sample_id, l.population, l.count AS feed_count, s.stored_count, l.count - s.stored_count AS difference
FROM l JOIN s ON l.sample_id = s.sample_id AND l.population = s.population
WHERE l.count <> s.stored_count
