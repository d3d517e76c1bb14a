SELECT 'subjects' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subjects)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(0 AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM subjects
UNION ALL
SELECT 'pain_visits' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pain_visits)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM pain_visits
UNION ALL
SELECT 'bpi_entries' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bpi_entries)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM bpi_entries
UNION ALL
SELECT 'form_entries' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM form_entries)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM form_entries
UNION ALL
SELECT 'insurance_forms' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_forms)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM insurance_forms
UNION ALL
SELECT 'medications' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM medications
UNION ALL
SELECT 'status_final' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM status_final)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM status_final
UNION ALL
SELECT 'postcodes' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postcodes)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE subjectid IS NULL OR trim(subjectid) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE subjectid IS NULL OR subjectid NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT subjectid) AS BIGINT) AS n_subjects
FROM postcodes
UNION ALL
SELECT 'eligibility_links' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eligibility_links)) AS BIGINT) AS n_duplicate,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR trim(SubjectID) = '') AS BIGINT) AS n_blank_key,
       CAST(count(*) FILTER (WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL)) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM eligibility_links
