WITH v AS (SELECT StudyEvent, SubjectID, PainImpactDate, (CASE WHEN NOT isnan(mBPI) THEN mBPI END) AS m FROM pain_visits)
SELECT StudyEvent, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects,
       CAST(count(m) AS BIGINT) AS n_scored, avg(m) AS mean_mbpi, stddev_samp(m) AS sd_mbpi, max(m) AS max_mbpi,
       min(PainImpactDate) AS first_date, max(PainImpactDate) AS last_date
FROM v GROUP BY StudyEvent
