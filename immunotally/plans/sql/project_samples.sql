-- One sample row per distinct sheet line, parsed and renamed.
WITH l AS (SELECT DISTINCT ON (src_file, src_row) * FROM sample_sheet)
SELECT src_file, src_row, CASE WHEN (sample IS NULL OR sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample END AS sample_id, CASE WHEN (subject IS NULL OR subject IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE subject END AS patient_id, CASE WHEN (sample_type IS NULL OR sample_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample_type END AS sample_type,
       CASE WHEN (treatment IS NULL OR treatment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE treatment END AS treatment, CASE WHEN (response IS NULL OR response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE response END AS response,
       CASE WHEN NOT (time_from_treatment_start IS NULL OR time_from_treatment_start IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(time_from_treatment_start), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(time_from_treatment_start) AS DOUBLE) = floor(TRY_CAST(trim(time_from_treatment_start) AS DOUBLE)) THEN CAST(TRY_CAST(trim(time_from_treatment_start) AS DOUBLE) AS BIGINT) END AS time_from_treatment_start
FROM l
