SELECT score, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS sd
FROM (
  SELECT score, CASE WHEN NOT isnan(value) THEN value END AS v
  FROM pain_visits UNPIVOT INCLUDE NULLS (value FOR score IN (
    BPIintensScore_Orig, BPIintensScore, BPIinterferScore, KOOSPainScaleScore, KOOSFuncScaleScore,
    KOOSQOLScaleScore, KOOSSummScore, PCQTotalScore, mBPI))
)
GROUP BY score
