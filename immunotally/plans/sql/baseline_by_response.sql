-- Baseline samples per non-null response, largest first.
SELECT s.response, COUNT(*) AS count
FROM samples s JOIN patients p ON s.patient_id = p.patient_id
WHERE p.indication = 'melanoma' AND s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0
  AND s.treatment = 'miraclib' AND response IS NOT NULL
GROUP BY s.response ORDER BY count DESC, s.response
