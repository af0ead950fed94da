-- Deduplicated records, null counts and cells per normalised population and UTC hour of measurement.
WITH d AS (SELECT arg_min(f, (received_at, record_id)) AS r FROM count_feed f
           GROUP BY sample_id, regexp_replace(lower(trim(population)), ' ', '_', 'g'), recorded_at, count)
SELECT regexp_replace(lower(trim(r.population)), ' ', '_', 'g') AS population,
       make_timestamp(epoch_us(r.recorded_at) - (epoch_us(r.recorded_at) % 3600000000)) AS window_start,
       COUNT(*) AS n_records, COUNT(*) FILTER (WHERE r.count IS NULL) AS n_null,
       CAST(SUM(r.count) AS BIGINT) AS total_count
FROM d GROUP BY 1, 2
