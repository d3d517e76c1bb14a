SELECT 'bpi_entries' AS table_name, '_TDATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _TDATE IS NULL OR _TDATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _TDATE IS NOT NULL AND _TDATE <> '' AND CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM bpi_entries
UNION ALL
SELECT 'bpi_entries' AS table_name, '_AVERAGE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _AVERAGE IS NULL OR _AVERAGE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _AVERAGE IS NOT NULL AND _AVERAGE <> '' AND (CASE WHEN regexp_full_match(trim(_AVERAGE), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_AVERAGE) AS DOUBLE) END) IS NULL) AS BIGINT) AS n_invalid
FROM bpi_entries
UNION ALL
SELECT 'form_entries' AS table_name, '_TDATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _TDATE IS NULL OR _TDATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _TDATE IS NOT NULL AND _TDATE <> '' AND CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM form_entries
UNION ALL
SELECT 'form_entries' AS table_name, '_TDATEP1BASELINE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _TDATEP1BASELINE IS NULL OR _TDATEP1BASELINE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _TDATEP1BASELINE IS NOT NULL AND _TDATEP1BASELINE <> '' AND CAST(try_strptime(regexp_extract(replace(_TDATEP1BASELINE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM form_entries
UNION ALL
SELECT 'form_entries' AS table_name, '_TOTALOPIOIDCALC' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _TOTALOPIOIDCALC IS NULL OR _TOTALOPIOIDCALC = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _TOTALOPIOIDCALC IS NOT NULL AND _TOTALOPIOIDCALC <> '' AND (CASE WHEN regexp_full_match(trim(_TOTALOPIOIDCALC), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_TOTALOPIOIDCALC) AS DOUBLE) END) IS NULL) AS BIGINT) AS n_invalid
FROM form_entries
UNION ALL
SELECT 'survey_responses' AS table_name, 'totalopioid_dailydose_calc' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE totalopioid_dailydose_calc IS NULL OR totalopioid_dailydose_calc = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE totalopioid_dailydose_calc IS NOT NULL AND totalopioid_dailydose_calc <> '' AND (CASE WHEN regexp_full_match(trim(totalopioid_dailydose_calc), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(totalopioid_dailydose_calc) AS DOUBLE) END) IS NULL) AS BIGINT) AS n_invalid
FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'age_text' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE age_text IS NULL OR age_text = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE age_text IS NOT NULL AND age_text <> '' AND (CASE WHEN regexp_full_match(trim(age_text), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(age_text) AS DOUBLE) END) IS NULL) AS BIGINT) AS n_invalid
FROM survey_responses
UNION ALL
SELECT 'insurance_forms' AS table_name, '_INS_VERIFY_DATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _INS_VERIFY_DATE IS NULL OR _INS_VERIFY_DATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _INS_VERIFY_DATE IS NOT NULL AND _INS_VERIFY_DATE <> '' AND CAST(try_strptime(regexp_extract(replace(_INS_VERIFY_DATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM insurance_forms
UNION ALL
SELECT 'insurance_forms' AS table_name, '_HEIGHT_WEIGHT_DATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _HEIGHT_WEIGHT_DATE IS NULL OR _HEIGHT_WEIGHT_DATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _HEIGHT_WEIGHT_DATE IS NOT NULL AND _HEIGHT_WEIGHT_DATE <> '' AND CAST(try_strptime(regexp_extract(replace(_HEIGHT_WEIGHT_DATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM insurance_forms
UNION ALL
SELECT 'insurance_forms' AS table_name, '_HEIGHT_LENGTH' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _HEIGHT_LENGTH IS NULL OR _HEIGHT_LENGTH = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _HEIGHT_LENGTH IS NOT NULL AND _HEIGHT_LENGTH <> '' AND (CASE WHEN regexp_full_match(trim(_HEIGHT_LENGTH), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_HEIGHT_LENGTH) AS DOUBLE) END) IS NULL) AS BIGINT) AS n_invalid
FROM insurance_forms
UNION ALL
SELECT 'insurance_forms' AS table_name, '_WEIGHT' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _WEIGHT IS NULL OR _WEIGHT = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _WEIGHT IS NOT NULL AND _WEIGHT <> '' AND (CASE WHEN regexp_full_match(trim(_WEIGHT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_WEIGHT) AS DOUBLE) END) IS NULL) AS BIGINT) AS n_invalid
FROM insurance_forms
UNION ALL
SELECT 'medications' AS table_name, '_MEDSTARTDATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _MEDSTARTDATE IS NULL OR _MEDSTARTDATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _MEDSTARTDATE IS NOT NULL AND _MEDSTARTDATE <> '' AND CAST(try_strptime(regexp_extract(replace(_MEDSTARTDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM medications
UNION ALL
SELECT 'status_final' AS table_name, '_FINALSTATUSDATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _FINALSTATUSDATE IS NULL OR _FINALSTATUSDATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _FINALSTATUSDATE IS NOT NULL AND _FINALSTATUSDATE <> '' AND CAST(try_strptime(regexp_extract(replace(_FINALSTATUSDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM status_final
UNION ALL
SELECT 'status_final' AS table_name, '_DCINSURDENIALDATE' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE _DCINSURDENIALDATE IS NULL OR _DCINSURDENIALDATE = '') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE _DCINSURDENIALDATE IS NOT NULL AND _DCINSURDENIALDATE <> '' AND CAST(try_strptime(regexp_extract(replace(_DCINSURDENIALDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) IS NULL) AS BIGINT) AS n_invalid
FROM status_final
