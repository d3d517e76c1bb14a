SELECT SubjectID, P2RANDOMDATE, P2InterventionDate
FROM subjects WHERE P2InterventionDate IS NOT NULL AND contains(SubjectID, 'K04')
