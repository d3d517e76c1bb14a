SELECT 'cohort' AS scope, subjectid, zipcode FROM postcodes WHERE (zipcode IS NULL OR trim(zipcode) IN ('', 'NA')) AND subjectid IN (SELECT SubjectID FROM subjects)
UNION ALL
SELECT 'treated', subjectid, zipcode FROM postcodes WHERE (zipcode IS NULL OR trim(zipcode) IN ('', 'NA')) AND subjectid IN (SELECT SubjectID FROM subjects WHERE P2InterventionDate IS NOT NULL)
