-- Samples with their patient's attributes (inner join).
SELECT s.sample_id, s.patient_id, s.sample_type, s.treatment, s.response, s.time_from_treatment_start,
       p.project_id, p.age, p.sex, p.indication
FROM samples s JOIN patients p ON s.patient_id = p.patient_id
