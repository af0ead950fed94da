-- Counts with their sample's and patient's attributes (inner joins).
SELECT c.id, c.sample_id, c.population, c.count, s.patient_id, s.sample_type, s.treatment, s.response,
       s.time_from_treatment_start, p.project_id, p.age, p.sex, p.indication
FROM cell_counts c JOIN samples s ON c.sample_id = s.sample_id JOIN patients p ON s.patient_id = p.patient_id
