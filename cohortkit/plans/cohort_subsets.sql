SELECT SubjectID, 'treated' AS subset, P2RANDOMDATE, P2InterventionDate FROM subjects WHERE P2InterventionDate IS NOT NULL
UNION ALL
SELECT SubjectID, 'direct' AS subset, P2RANDOMDATE, P2InterventionDate FROM subjects WHERE P2Direct = 1
UNION ALL
SELECT SubjectID, 'sequential' AS subset, P2RANDOMDATE, P2InterventionDate FROM subjects WHERE P2Direct = 0
