-- One row per non-missing subject with the attributes of its first line (file_time, src_file, src_row).
WITH l AS (SELECT DISTINCT ON (src_file, src_row) * FROM sample_sheet),
p AS (SELECT CASE WHEN (subject IS NULL OR subject IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE subject END AS patient_id, CASE WHEN (project IS NULL OR project IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE project END AS project_id, CASE WHEN NOT (age IS NULL OR age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(age), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(age) AS DOUBLE) = floor(TRY_CAST(trim(age) AS DOUBLE)) THEN CAST(TRY_CAST(trim(age) AS DOUBLE) AS BIGINT) END AS age,
             CASE WHEN (sex IS NULL OR sex IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sex END AS sex, CASE WHEN (condition IS NULL OR condition IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE condition END AS indication, file_time, src_file, src_row FROM l)
SELECT patient_id, f.project_id, f.age, f.sex, f.indication
FROM (SELECT patient_id, arg_min({'project_id': project_id, 'age': age, 'sex': sex, 'indication': indication},
                                 (file_time, src_file, src_row)) AS f
      FROM p WHERE patient_id IS NOT NULL GROUP BY patient_id)
