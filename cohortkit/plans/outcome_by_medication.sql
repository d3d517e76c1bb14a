WITH m AS (
SELECT SubjectID, CAST(count(*) AS BIGINT) AS Number_of_Medications, string_agg(cls, ', ' ORDER BY cls) AS Medication_List
FROM (
  SELECT DISTINCT SubjectID,
         CASE WHEN (contains(lower(_MEDNAME), 'fish') OR contains(lower(_MEDNAME), 'omega')) AND contains(lower(_MEDNAME), 'glucosamine') THEN 'Both'
              WHEN contains(lower(_MEDNAME), 'fish') OR contains(lower(_MEDNAME), 'omega') THEN 'Fish Oil'
              WHEN contains(lower(_MEDNAME), 'glucosamine') THEN 'Glucosamine' END AS cls
  FROM medications WHERE SubjectID IN (SELECT SubjectID FROM subjects)
) WHERE cls IS NOT NULL
GROUP BY SubjectID
),
s AS (SELECT s.SubjectID, m.Medication_List, (CASE WHEN NOT isnan(s.P2BLBPIIntensScore) THEN s.P2BLBPIIntensScore END) AS score FROM subjects s LEFT JOIN m ON s.SubjectID = m.SubjectID)
SELECT Medication_List, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean, stddev_samp(score) AS sd,
       CASE WHEN count(score) = count(*) THEN min(score) END AS min, quantile_cont(score, 0.5) AS median, max(score) AS max
FROM s GROUP BY Medication_List
