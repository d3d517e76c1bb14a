WITH v AS (SELECT CAST(abs(P2RANDOMDATE - P2InterventionDate) AS DOUBLE) AS x FROM subjects WHERE P2RANDOMDATE IS NOT NULL AND P2InterventionDate IS NOT NULL),
lo AS (SELECT min(x) AS xmin FROM v),
b AS (
  SELECT CASE WHEN v.x = lo.xmin AND (v.x - 10/2.0) / 10 = floor((v.x - 10/2.0) / 10)
              THEN ceil((v.x - 10/2.0) / 10) + 1
              ELSE ceil((v.x - 10/2.0) / 10) END AS b
  FROM v, lo
),
c AS (SELECT CAST(b AS BIGINT) AS b, count(*) AS n FROM b GROUP BY 1),
g AS (SELECT unnest(generate_series(min(b), max(b))) AS b FROM c HAVING count(*) > 0)
SELECT CAST(g.b * 10 AS INTEGER) AS bin_center, CAST(coalesce(c.n, 0) AS BIGINT) AS n_subjects, g.b * 10 = 180 AS contains_180
FROM g LEFT JOIN c ON g.b = c.b
