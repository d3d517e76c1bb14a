SELECT SubjectID, P2InterventionDate IS NOT NULL AS Treated FROM subjects s
WHERE NOT EXISTS (SELECT 1 FROM pain_visits v WHERE v.SubjectID = s.SubjectID)
