WITH base AS (SELECT * FROM pain_visits),
k AS (SELECT row_number() OVER () AS rid, * FROM base),
long AS (
  SELECT rid, var, CAST(val AS DOUBLE) AS val FROM (UNPIVOT k ON "BPIintensScore_Orig", "BPIintensScore", "BPIinterferScore", "KOOSPainScaleScore", "KOOSFuncScaleScore", "KOOSQOLScaleScore", "KOOSSummScore", "PCQTotalScore", "mBPI" INTO NAME var VALUE val)
  WHERE val IS NOT NULL AND NOT isnan(val)
),
names AS (SELECT * FROM (VALUES ('BPIintensScore_Orig', 0), ('BPIintensScore', 1), ('BPIinterferScore', 2), ('KOOSPainScaleScore', 3), ('KOOSFuncScaleScore', 4), ('KOOSQOLScaleScore', 5), ('KOOSSummScore', 6), ('PCQTotalScore', 7), ('mBPI', 8)) t(var, i)),
grid AS (SELECT a.var AS var1, b.var AS var2 FROM names a, names b WHERE a.var < b.var),
m AS (
  SELECT a.var AS var1, b.var AS var2, count(*) AS n, covar_pop(a.val, b.val) AS cxy,
         var_pop(a.val) AS vx, var_pop(b.val) AS vy
  FROM long a JOIN long b ON a.rid = b.rid
  GROUP BY 1, 2
),
r AS (
  SELECT grid.var1, grid.var2, CAST(coalesce(m.n, 0) AS BIGINT) AS n_pairs,
         CASE WHEN m.n >= 2 AND m.vx > 0 AND m.vy > 0
              THEN CASE WHEN grid.var1 = grid.var2 THEN 1.0 ELSE greatest(-1.0, least(1.0, m.cxy / sqrt(m.vx * m.vy))) END END AS r
  FROM grid LEFT JOIN m ON grid.var1 = m.var1 AND grid.var2 = m.var2
)
SELECT var1, var2, n_pairs, CAST(r AS DOUBLE) AS r FROM r
