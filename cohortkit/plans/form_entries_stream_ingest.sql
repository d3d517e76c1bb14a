SELECT nullif(SubjectID, '') AS SubjectID, nullif(FormName, '') AS FormName, nullif(StudyEvent, '') AS StudyEvent, _TDATE, CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) AS entry_date
FROM form_entries
