-- Exact percentages of the latest feed counts within each sample.
WITH l AS (SELECT sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g') AS population, arg_max(count, (recorded_at, record_id)) AS count,
         max(recorded_at) AS recorded_at, arg_max(record_id, (recorded_at, record_id)) AS record_id
  FROM count_feed WHERE count IS NOT NULL GROUP BY sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g')),
t AS (SELECT sample_id, CAST(SUM(count) AS BIGINT) AS total_count FROM l GROUP BY sample_id)
SELECT l.sample_id, l.population, l.count, t.total_count,
       CASE WHEN t.total_count = 0 THEN NULL
            ELSE sign(l.count) * sign(t.total_count)
                 * ((20000 * abs(l.count) + abs(t.total_count)) // (2 * abs(t.total_count))) / 100::DOUBLE
       END AS percentage
FROM l JOIN t ON l.sample_id = t.sample_id
