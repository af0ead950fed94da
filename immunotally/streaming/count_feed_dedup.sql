-- One record per measurement (sample, normalised population, recorded_at, count): the earliest arrival.
SELECT r.record_id, r.sample_id, r.population, r.count, r.instrument, r.recorded_at, r.received_at
FROM (SELECT arg_min(f, (received_at, record_id)) AS r FROM count_feed f
      GROUP BY sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g'), recorded_at, count)
