SELECT DISTINCT s.SubjectID FROM subjects s
WHERE EXISTS (SELECT 1 FROM pain_visits v WHERE v.SubjectID = s.SubjectID AND v.PainImpactDate = s.P2RANDOMDATE
              AND v.mBPI IS NOT NULL AND NOT isnan(v.mBPI))
