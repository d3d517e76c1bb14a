SELECT SubjectID, StudyEvent, PainImpactDate, mBPI FROM (
  SELECT *, row_number() OVER (PARTITION BY SubjectID ORDER BY PainImpactDate ASC NULLS LAST, StudyEvent ASC NULLS LAST, mBPI ASC NULLS LAST) AS rn
  FROM (SELECT SubjectID, StudyEvent, PainImpactDate, (CASE WHEN NOT isnan(mBPI) THEN mBPI END) AS mBPI FROM pain_visits)
) WHERE rn = 1
