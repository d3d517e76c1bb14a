WITH m AS (SELECT SubjectID, max(PainImpactDate) AS d FROM pain_visits GROUP BY SubjectID)
SELECT SubjectID, StudyEvent, PainImpactDate, (CASE WHEN NOT isnan(mBPI) THEN mBPI END) AS mBPI FROM pain_visits v
WHERE PainImpactDate = (SELECT d FROM m WHERE m.SubjectID = v.SubjectID)
   OR (SELECT d FROM m WHERE m.SubjectID = v.SubjectID) IS NULL
