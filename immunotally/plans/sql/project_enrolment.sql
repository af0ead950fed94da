-- Patients, samples and baseline samples per project of the registry or of the patients.
WITH ids AS (SELECT project_id FROM projects UNION SELECT project_id FROM patients),
pt AS (SELECT project_id, COUNT(*) AS n FROM patients GROUP BY project_id),
sm AS (SELECT p.project_id, COUNT(*) AS n, COUNT(*) FILTER (
         WHERE p.indication = 'melanoma' AND s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0
           AND s.treatment = 'miraclib') AS nb
       FROM samples s JOIN patients p ON s.patient_id = p.patient_id GROUP BY p.project_id)
SELECT ids.project_id, ids.project_id IN (SELECT project_id FROM projects) AS in_registry,
       coalesce(pt.n, 0) AS n_patients, coalesce(sm.n, 0) AS n_samples, coalesce(sm.nb, 0) AS n_baseline
FROM ids LEFT JOIN pt ON ids.project_id = pt.project_id LEFT JOIN sm ON ids.project_id = sm.project_id
