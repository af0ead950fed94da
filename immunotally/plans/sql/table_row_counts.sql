-- Rows of each stored table.
SELECT 'projects' AS table_name, COUNT(*) AS n_rows FROM projects
UNION ALL SELECT 'patients', COUNT(*) FROM patients
UNION ALL SELECT 'samples', COUNT(*) FROM samples
UNION ALL SELECT 'cell_counts', COUNT(*) FROM cell_counts
