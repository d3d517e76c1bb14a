SELECT split_part(SubjectID, '-', 1) AS site, CAST(date_trunc('month', P2RANDOMDATE) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_randomised,
       CAST(count(P2InterventionDate) AS BIGINT) AS n_treated,
       CAST(count(*) FILTER (WHERE abs(P2RANDOMDATE - P2InterventionDate) > 180) AS BIGINT) AS n_over_180
FROM subjects WHERE P2RANDOMDATE IS NOT NULL
GROUP BY 1, 2
