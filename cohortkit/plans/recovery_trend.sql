WITH visits AS (
    SELECT CAST(v.PainImpactDate - s.P2InterventionDate AS INTEGER) AS day, v.* EXCLUDE (SubjectID, StudyEvent, PainImpactDate)
    FROM pain_visits v JOIN subjects s USING (SubjectID) WHERE v.PainImpactDate >= s.P2InterventionDate),
long AS (SELECT * FROM visits UNPIVOT INCLUDE NULLS (x FOR score IN (COLUMNS(* EXCLUDE (day))))),
counts AS (SELECT score, day, x, count(*) AS c FROM long WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL),
pairs AS (
    SELECT a.score, sum(CASE WHEN b.day > a.day AND b.x > a.x THEN a.c * b.c END) AS con,
           sum(CASE WHEN b.day > a.day AND b.x < a.x THEN a.c * b.c END) AS dis,
           sum(CASE WHEN b.day > a.day THEN a.c * b.c END) AS d, sum(CASE WHEN b.x > a.x THEN a.c * b.c END) AS s
    FROM counts a JOIN counts b USING (score) GROUP BY a.score)
SELECT score, CAST(coalesce(sum(c), 0) AS BIGINT) AS n, CAST(coalesce(any_value(con), 0) AS BIGINT) AS n_concordant,
       CAST(coalesce(any_value(dis), 0) AS BIGINT) AS n_discordant,
       (coalesce(any_value(con), 0) - coalesce(any_value(dis), 0)) / sqrt(nullif(CAST(any_value(d) AS DOUBLE) * any_value(s), 0)) AS tau_b
FROM (SELECT DISTINCT score FROM long) LEFT JOIN counts USING (score) LEFT JOIN pairs USING (score) GROUP BY score
