WITH s AS (
  SELECT CASE WHEN P2Direct = 1 THEN 'direct' WHEN P2Direct = 0 THEN 'sequential' END AS route,
         (CASE WHEN NOT isnan(P2W12BPIIntensScore_both) THEN P2W12BPIIntensScore_both END) - (CASE WHEN NOT isnan(P2BLBPIIntensScore) THEN P2BLBPIIntensScore END) AS d_intensity,
         (CASE WHEN NOT isnan(P2W12BPIInterferScore) THEN P2W12BPIInterferScore END) - (CASE WHEN NOT isnan(P2BLBPIInterferScore) THEN P2BLBPIInterferScore END) AS d_interference,
         (CASE WHEN NOT isnan(P2W12KOOSSummScore) THEN P2W12KOOSSummScore END) - (CASE WHEN NOT isnan(P2BLKOOSSummScore) THEN P2BLKOOSSummScore END) AS d_koos
  FROM subjects
), long AS (
  SELECT route, 'intensity' AS measure, d_intensity AS d, d_intensity < 0 AS better FROM s
  UNION ALL SELECT route, 'interference', d_interference, d_interference < 0 FROM s
  UNION ALL SELECT route, 'koos', d_koos, d_koos > 0 FROM s
)
SELECT route, measure, CAST(count(d) AS BIGINT) AS n, avg(d) AS mean_change, stddev_samp(d) AS sd_change,
       CAST(count(*) FILTER (WHERE better) AS BIGINT) AS improved
FROM long GROUP BY route, measure
