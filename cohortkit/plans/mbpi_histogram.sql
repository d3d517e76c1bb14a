WITH v AS (SELECT mBPI AS x FROM pain_visits WHERE mBPI IS NOT NULL AND NOT isnan(mBPI)),
lo AS (SELECT min(x) AS xmin FROM v),
b AS (
  SELECT CASE WHEN v.x = lo.xmin AND (v.x - 1/2.0) / 1 = floor((v.x - 1/2.0) / 1)
              THEN ceil((v.x - 1/2.0) / 1) + 1
              ELSE ceil((v.x - 1/2.0) / 1) END AS b
  FROM v, lo
),
c AS (SELECT CAST(b AS BIGINT) AS b, count(*) AS n FROM b GROUP BY 1),
g AS (SELECT unnest(generate_series(min(b), max(b))) AS b FROM c HAVING count(*) > 0)
SELECT CAST(g.b * 1 AS DOUBLE) AS bin_center, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.b = c.b
