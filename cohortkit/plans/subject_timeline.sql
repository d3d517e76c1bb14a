WITH r AS (
  SELECT SubjectID, 'visit' AS source, StudyEvent, PainImpactDate AS event_date FROM pain_visits
  UNION ALL SELECT SubjectID, 'bpi', StudyEvent, CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) FROM bpi_entries
  UNION ALL SELECT SubjectID, FormName, StudyEvent, CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) FROM form_entries
)
SELECT SubjectID, source, nullif(StudyEvent, '') AS StudyEvent, event_date,
       CAST(rank() OVER (PARTITION BY SubjectID ORDER BY event_date ASC NULLS LAST) AS INTEGER) AS seq,
       CAST(event_date - min(event_date) OVER (PARTITION BY SubjectID) AS INTEGER) AS days_since_first
FROM r
