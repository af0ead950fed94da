-- Samples and sampled time points per stored patient.
SELECT patient_id, COUNT(*) AS n_samples, COUNT(DISTINCT time_from_treatment_start) AS n_timepoints,
       MIN(time_from_treatment_start) AS first_time, MAX(time_from_treatment_start) AS last_time
FROM samples GROUP BY patient_id
