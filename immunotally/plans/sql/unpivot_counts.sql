-- Five long count rows per distinct sheet line, invalid or missing counts as nulls.
WITH l AS (SELECT DISTINCT ON (src_file, src_row) * FROM sample_sheet)
SELECT src_file, src_row, CASE WHEN (sample IS NULL OR sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample END AS sample_id, 'b_cell' AS population, CASE WHEN NOT (b_cell IS NULL OR b_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(b_cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(b_cell) AS DOUBLE) = floor(TRY_CAST(trim(b_cell) AS DOUBLE)) THEN CAST(TRY_CAST(trim(b_cell) AS DOUBLE) AS BIGINT) END AS count FROM l
UNION ALL
SELECT src_file, src_row, CASE WHEN (sample IS NULL OR sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample END AS sample_id, 'cd8_t_cell' AS population, CASE WHEN NOT (cd8_t_cell IS NULL OR cd8_t_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(cd8_t_cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(cd8_t_cell) AS DOUBLE) = floor(TRY_CAST(trim(cd8_t_cell) AS DOUBLE)) THEN CAST(TRY_CAST(trim(cd8_t_cell) AS DOUBLE) AS BIGINT) END AS count FROM l
UNION ALL
SELECT src_file, src_row, CASE WHEN (sample IS NULL OR sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample END AS sample_id, 'cd4_t_cell' AS population, CASE WHEN NOT (cd4_t_cell IS NULL OR cd4_t_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(cd4_t_cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(cd4_t_cell) AS DOUBLE) = floor(TRY_CAST(trim(cd4_t_cell) AS DOUBLE)) THEN CAST(TRY_CAST(trim(cd4_t_cell) AS DOUBLE) AS BIGINT) END AS count FROM l
UNION ALL
SELECT src_file, src_row, CASE WHEN (sample IS NULL OR sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample END AS sample_id, 'nk_cell' AS population, CASE WHEN NOT (nk_cell IS NULL OR nk_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(nk_cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(nk_cell) AS DOUBLE) = floor(TRY_CAST(trim(nk_cell) AS DOUBLE)) THEN CAST(TRY_CAST(trim(nk_cell) AS DOUBLE) AS BIGINT) END AS count FROM l
UNION ALL
SELECT src_file, src_row, CASE WHEN (sample IS NULL OR sample IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE sample END AS sample_id, 'monocyte' AS population, CASE WHEN NOT (monocyte IS NULL OR monocyte IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(monocyte), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(monocyte) AS DOUBLE) = floor(TRY_CAST(trim(monocyte) AS DOUBLE)) THEN CAST(TRY_CAST(trim(monocyte) AS DOUBLE) AS BIGINT) END AS count FROM l
