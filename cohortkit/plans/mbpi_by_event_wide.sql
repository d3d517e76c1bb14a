WITH v AS (SELECT SubjectID, StudyEvent, PainImpactDate, (CASE WHEN NOT isnan(mBPI) THEN mBPI END) AS mBPI FROM pain_visits WHERE StudyEvent IN ('P2 Baseline', 'P2 Week 4 Follow-up', 'P2 Week 8 Follow-up', 'P2 Week 12 Follow-up')),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SubjectID, StudyEvent ORDER BY PainImpactDate DESC NULLS LAST, mBPI DESC NULLS LAST) AS rn FROM v) WHERE rn = 1)
SELECT SubjectID, max(CASE WHEN StudyEvent = 'P2 Baseline' THEN mBPI END) AS mBPI_baseline, max(CASE WHEN StudyEvent = 'P2 Week 4 Follow-up' THEN mBPI END) AS mBPI_week4, max(CASE WHEN StudyEvent = 'P2 Week 8 Follow-up' THEN mBPI END) AS mBPI_week8, max(CASE WHEN StudyEvent = 'P2 Week 12 Follow-up' THEN mBPI END) AS mBPI_week12
FROM one GROUP BY SubjectID
