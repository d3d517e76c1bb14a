WITH last AS (SELECT max(greatest(P2RANDOMDATE, P2InterventionDate)) AS d FROM subjects),
waits AS (
    SELECT CASE P2Direct WHEN 1 THEN 'direct' WHEN 0 THEN 'sequential' END AS route,
           CAST(abs(coalesce(P2InterventionDate, d) - P2RANDOMDATE) AS INTEGER) AS day, P2InterventionDate IS NOT NULL AS treated
    FROM subjects, last WHERE P2RANDOMDATE IS NOT NULL),
days AS (SELECT route, day, count(*) AS n, count(*) FILTER (treated) AS n_treated FROM waits GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY route ORDER BY day DESC) AS n_at_risk FROM days)
SELECT route, day, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_treated,
       product(1 - n_treated / n_at_risk) OVER (PARTITION BY route ORDER BY day) AS share_waiting
FROM risk WHERE n_treated > 0
