SELECT SubjectID, CAST(count(*) AS BIGINT) AS Number_of_Medications, string_agg(cls, ', ' ORDER BY cls) AS Medication_List
FROM (
  SELECT DISTINCT SubjectID,
         CASE WHEN (contains(lower(_MEDNAME), 'fish') OR contains(lower(_MEDNAME), 'omega')) AND contains(lower(_MEDNAME), 'glucosamine') THEN 'Both'
              WHEN contains(lower(_MEDNAME), 'fish') OR contains(lower(_MEDNAME), 'omega') THEN 'Fish Oil'
              WHEN contains(lower(_MEDNAME), 'glucosamine') THEN 'Glucosamine' END AS cls
  FROM medications WHERE SubjectID IN (SELECT SubjectID FROM subjects)
) WHERE cls IS NOT NULL
GROUP BY SubjectID
