-- Latest non-null count per sample and normalised population (largest recorded_at, then record_id).
SELECT sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g') AS population, arg_max(count, (recorded_at, record_id)) AS count,
         max(recorded_at) AS recorded_at, arg_max(record_id, (recorded_at, record_id)) AS record_id
  FROM count_feed WHERE count IS NOT NULL GROUP BY sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g')
