WITH d AS (SELECT *, count(*) AS copies FROM pain_visits GROUP BY ALL)
SELECT SubjectID, StudyEvent, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct, count(*) = 1 AS exact_copies_only
FROM d GROUP BY SubjectID, StudyEvent HAVING sum(copies) > 1
