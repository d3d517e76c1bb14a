SELECT v.SubjectID, v.StudyEvent, v.PainImpactDate, (CASE WHEN NOT isnan(v.BPIintensScore) THEN v.BPIintensScore END) AS mBPI,
       CAST(s.P2RANDOMDATE - v.PainImpactDate AS INTEGER) AS gap_rand,
       CAST(s.P2InterventionDate - v.PainImpactDate AS INTEGER) AS gap_inter,
       (v.BPIintensScore IS NULL OR isnan(v.BPIintensScore)) AS is_missing
FROM pain_visits v JOIN subjects s ON v.SubjectID = s.SubjectID
WHERE v.StudyEvent IN ('P2 Online Direct Recruit Assessments', 'P2 Online Sequential Recruits Assessments', 'P2 Baseline')
