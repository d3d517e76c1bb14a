SELECT StudyEvent, (CASE WHEN (CASE WHEN regexp_full_match(trim(_OPIOIDUSEREPORT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSEREPORT) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_OPIOIDUSEREPORT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSEREPORT) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_OPIOIDUSEREPORT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSEREPORT) AS DOUBLE) END)) AS INTEGER) END) AS code, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM form_entries WHERE FormName = 'checklist' GROUP BY 1, 2
