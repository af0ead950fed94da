-- Melanoma patients' PBMC samples under miraclib at time 0, null responses kept.
SELECT s.sample_id, s.patient_id, s.treatment, s.response, s.sample_type, s.time_from_treatment_start,
       p.indication, p.sex, p.project_id
FROM samples s JOIN patients p ON s.patient_id = p.patient_id
WHERE p.indication = 'melanoma' AND s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0
  AND s.treatment = 'miraclib'
