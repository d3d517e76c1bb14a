WITH b AS (SELECT DISTINCT SubjectID FROM pain_visits WHERE StudyEvent = 'P2 Baseline'),
s AS (
  SELECT split_part(s.SubjectID, '-', 1) AS site_code, s.P2InterventionDate, s.P2Direct,
         CAST(s.P2InterventionDate - s.P2RANDOMDATE AS DOUBLE) AS delay, b.SubjectID AS has_baseline
  FROM subjects s LEFT JOIN b ON s.SubjectID = b.SubjectID
),
per AS (
  SELECT site_code, count(*) AS n_subjects, count(P2InterventionDate) AS n_treated,
         count(*) FILTER (WHERE P2Direct = 1) AS n_direct, quantile_cont(delay, 0.5) AS median_delay,
         count(has_baseline) AS n_baseline
  FROM s GROUP BY site_code
)
SELECT sites.site_code, sites.site_name,
       CAST(coalesce(per.n_subjects, 0) AS BIGINT) AS n_subjects,
       CAST(coalesce(per.n_treated, 0) AS BIGINT) AS n_treated,
       CAST(coalesce(per.n_direct, 0) AS BIGINT) AS n_direct,
       CAST(per.median_delay AS DOUBLE) AS median_delay,
       CAST(CASE WHEN per.n_subjects > 0 THEN per.n_baseline / per.n_subjects END AS DOUBLE) AS baseline_share
FROM sites LEFT JOIN per ON sites.site_code = per.site_code
