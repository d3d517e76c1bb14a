WITH v AS (SELECT SubjectID, PainImpactDate AS BMI_Date FROM pain_visits WHERE StudyEvent IN ('P2 Online Direct Recruit Assessments', 'P2 Online Sequential Recruits Assessments'))
SELECT s.SubjectID, s.P2RANDOMDATE, (CASE WHEN NOT isnan(s.BMI) THEN s.BMI END) AS BMI, v.BMI_Date,
       CAST(s.P2RANDOMDATE - v.BMI_Date AS INTEGER) AS Days_BMI_to_Random,
       ((CASE WHEN NOT isnan(s.BMI) THEN s.BMI END) IS NOT NULL AND s.P2RANDOMDATE - v.BMI_Date >= 0 AND s.P2RANDOMDATE - v.BMI_Date <= 180) AS Viable_for_Randomisation
FROM subjects s LEFT JOIN v ON s.SubjectID = v.SubjectID
