-- Baseline samples per non-null project_id, largest first.
SELECT p.project_id, COUNT(*) AS count
FROM samples s JOIN patients p ON s.patient_id = p.patient_id
WHERE p.indication = 'melanoma' AND s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0
  AND s.treatment = 'miraclib' AND project_id IS NOT NULL
GROUP BY p.project_id ORDER BY count DESC, p.project_id
