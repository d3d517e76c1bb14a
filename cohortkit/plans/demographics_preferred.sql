WITH d AS (
  SELECT * FROM (
    SELECT SubjectID, StudyEvent, _TDATE,
           row_number() OVER (PARTITION BY SubjectID ORDER BY _TDATE DESC NULLS LAST, StudyEvent ASC NULLS LAST) AS rn
    FROM form_entries WHERE FormName = 'demographics'
  ) WHERE rn = 1
)
SELECT s.SubjectID, s.P2Direct, d.StudyEvent, d._TDATE,
       coalesce((s.P2Direct = 1 AND d.StudyEvent = 'P2 Online Direct Recruit Assessments')
                OR (s.P2Direct = 0 AND d.StudyEvent = 'P1 Pre-Intervention'), FALSE) AS is_preferred
FROM subjects s LEFT JOIN d ON s.SubjectID = d.SubjectID
