-- Records received more than two hours after measurement, with the lag in whole seconds.
SELECT record_id, sample_id, population, recorded_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(recorded_at)) / 1e6) AS BIGINT) AS lag_seconds
FROM count_feed WHERE epoch_us(received_at) - epoch_us(recorded_at) > 7200000000
