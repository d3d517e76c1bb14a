SELECT 'pain_visits' AS table_name, SubjectID, CAST(count(*) AS BIGINT) AS n_rows FROM pain_visits WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL) GROUP BY SubjectID
UNION ALL
SELECT 'bpi_entries' AS table_name, SubjectID, CAST(count(*) AS BIGINT) AS n_rows FROM bpi_entries WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL) GROUP BY SubjectID
UNION ALL
SELECT 'form_entries' AS table_name, SubjectID, CAST(count(*) AS BIGINT) AS n_rows FROM form_entries WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL) GROUP BY SubjectID
UNION ALL
SELECT 'medications' AS table_name, SubjectID, CAST(count(*) AS BIGINT) AS n_rows FROM medications WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL) GROUP BY SubjectID
UNION ALL
SELECT 'eligibility_links' AS table_name, SubjectID, CAST(count(*) AS BIGINT) AS n_rows FROM eligibility_links WHERE SubjectID IS NULL OR SubjectID NOT IN (SELECT SubjectID FROM subjects WHERE SubjectID IS NOT NULL) GROUP BY SubjectID
