-- Every distinct non-missing project text over all sheet lines.
SELECT DISTINCT project AS project_id FROM sample_sheet
WHERE NOT (project IS NULL OR project IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
