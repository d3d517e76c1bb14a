WITH v AS (
  SELECT SubjectID,
         bool_or(StudyEvent = 'P2 Week 4 Follow-up') AS w4, bool_or(StudyEvent = 'P2 Week 8 Follow-up') AS w8,
         bool_or(StudyEvent = 'P2 Week 12 Follow-up') AS w12
  FROM pain_visits WHERE mBPI IS NOT NULL AND NOT isnan(mBPI) GROUP BY SubjectID
)
SELECT s.SubjectID, coalesce(v.w4, FALSE) AS has_week4, coalesce(v.w8, FALSE) AS has_week8, coalesce(v.w12, FALSE) AS has_week12,
       CAST(coalesce(v.w4, FALSE)::INTEGER + coalesce(v.w8, FALSE)::INTEGER + coalesce(v.w12, FALSE)::INTEGER AS INTEGER) AS n_followups
FROM subjects s LEFT JOIN v ON s.SubjectID = v.SubjectID
WHERE s.P2InterventionDate IS NOT NULL
