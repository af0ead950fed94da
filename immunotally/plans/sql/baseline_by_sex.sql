-- Baseline samples per non-null sex, largest first.
SELECT p.sex, COUNT(*) AS count
FROM samples s JOIN patients p ON s.patient_id = p.patient_id
WHERE p.indication = 'melanoma' AND s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0
  AND s.treatment = 'miraclib' AND sex IS NOT NULL
GROUP BY p.sex ORDER BY count DESC, p.sex
