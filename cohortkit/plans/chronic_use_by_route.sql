SELECT 'sequential' AS route, s.SubjectID, s.P2RANDOMDATE, s.P2InterventionDate, s.P2Direct, s.P2InterventionDate IS NOT NULL AS Treated,
       f._TDATE AS Date, (CASE WHEN (CASE WHEN regexp_full_match(trim(f._OPIOIDUSEYN), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._OPIOIDUSEYN) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(f._OPIOIDUSEYN), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._OPIOIDUSEYN) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(f._OPIOIDUSEYN), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._OPIOIDUSEYN) AS DOUBLE) END)) AS INTEGER) END) AS _OPIOIDUSEYN
FROM subjects s LEFT JOIN (SELECT * FROM form_entries WHERE FormName = 'symptoms_problems') f ON s.SubjectID = f.SubjectID
WHERE s.P2Direct = 0
UNION ALL
SELECT 'direct', s.SubjectID, s.P2RANDOMDATE, s.P2InterventionDate, s.P2Direct, s.P2InterventionDate IS NOT NULL,
       f._TDATEP1BASELINE, (CASE WHEN (CASE WHEN regexp_full_match(trim(f._OPIOIDUSEYN), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._OPIOIDUSEYN) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(f._OPIOIDUSEYN), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._OPIOIDUSEYN) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(f._OPIOIDUSEYN), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._OPIOIDUSEYN) AS DOUBLE) END)) AS INTEGER) END)
FROM subjects s JOIN form_entries f ON s.SubjectID = f.SubjectID
WHERE s.P2Direct = 1 AND f.FormName = 'crncpain' AND f.StudyEvent = 'P2 Online Direct Recruit Assessments'
