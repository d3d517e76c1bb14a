WITH base AS (
WITH y AS (
  SELECT *, year(P2RANDOMDATE) - year(DOB) AS ydiff FROM subjects
), w AS (
  SELECT *, ydiff - CASE WHEN CAST(DOB + to_years(ydiff) AS DATE) > P2RANDOMDATE THEN 1 ELSE 0 END AS whole FROM y
)
SELECT SubjectID, P2RANDOMDATE,
       CAST(CASE WHEN Sex = 'Male' THEN 1.0 WHEN Sex = 'Female' THEN 2.0 WHEN Sex = 'Unknown' THEN 0.0 END AS DOUBLE) AS Sex,
       (CASE WHEN NOT isnan(Ethnic) THEN Ethnic END) AS Ethnicity, (CASE WHEN NOT isnan(Race) THEN Race END) AS Race, DOB,
       (CASE WHEN NOT isnan(P2PROMISFat4aTScore) THEN P2PROMISFat4aTScore END) AS "PROMIS Fatigue Score", (CASE WHEN NOT isnan(P2BLPROMISSlpDist6TScore) THEN P2BLPROMISSlpDist6TScore END) AS "PROMIS Sleep Disturbance Score", (CASE WHEN NOT isnan(P2BLPROMISPhysFx6TScore) THEN P2BLPROMISPhysFx6TScore END) AS "PROMIS Physical Function Score", (CASE WHEN NOT isnan(P2W12PGIC) THEN P2W12PGIC END) AS "PGIC", (CASE WHEN NOT isnan(P2BLBPIIntensScore) THEN P2BLBPIIntensScore END) AS "Baseline BPI Intensity", (CASE WHEN NOT isnan(P2W12BPIIntensScore_both) THEN P2W12BPIIntensScore_both END) AS "Week 12 BPI Intensity", (CASE WHEN NOT isnan(P2BLBPIInterferScore) THEN P2BLBPIInterferScore END) AS "Baseline BPI Interference", (CASE WHEN NOT isnan(P2W12BPIInterferScore) THEN P2W12BPIInterferScore END) AS "Week 12 BPI Interference", (CASE WHEN NOT isnan(P2BLKOOSSummScore) THEN P2BLKOOSSummScore END) AS "Baseline KOOS Summary Score", (CASE WHEN NOT isnan(P2W12KOOSSummScore) THEN P2W12KOOSSummScore END) AS "Week 12KOOS Summary Score", (CASE WHEN NOT isnan(P2WPIPast7DayScore) THEN P2WPIPast7DayScore END) AS "WPI Score", (CASE WHEN NOT isnan(P2SympSevrPast6MoScore) THEN P2SympSevrPast6MoScore END) AS "Symptom Severity Score", (CASE WHEN NOT isnan(P2WPITotalScore) THEN P2WPITotalScore END) AS "Diffused Pain Phenotype", (CASE WHEN NOT isnan(P2BLPCQTotalScore) THEN P2BLPCQTotalScore END) AS "Baseline Pain Catastrophising", (CASE WHEN NOT isnan(P2W12PCQTotalScore) THEN P2W12PCQTotalScore END) AS "Week 12 Pain Catastrophising", (CASE WHEN NOT isnan(P2BLCPCIsummaryScore) THEN P2BLCPCIsummaryScore END) AS "Chronic Pain Coping", (CASE WHEN NOT isnan(P2BLASESscore) THEN P2BLASESscore END) AS "Self-Efficacy for Disease Management", (CASE WHEN NOT isnan(P2CDRISCScore) THEN P2CDRISCScore END) AS "Resiliency", (CASE WHEN NOT isnan(P2BLHighImpChronPainYN) THEN P2BLHighImpChronPainYN END) AS "High Impact Chronic Pain", (CASE WHEN NOT isnan(P2BLSleepDurationCat) THEN P2BLSleepDurationCat END) AS "Sleep Duration Score",
       round_even((whole + CAST(P2RANDOMDATE - CAST(DOB + to_years(whole) AS DATE) AS DOUBLE)
          / CAST(CAST(DOB + to_years(whole + 1) AS DATE) - CAST(DOB + to_years(whole) AS DATE) AS DOUBLE)), 1) AS "Age at Randomisation"
FROM w
),
k AS (SELECT row_number() OVER () AS rid, * FROM base),
long AS (
  SELECT rid, var, CAST(val AS DOUBLE) AS val FROM (UNPIVOT k ON "Sex", "Ethnicity", "Race", "PROMIS Fatigue Score", "PROMIS Sleep Disturbance Score", "PROMIS Physical Function Score", "PGIC", "Baseline BPI Intensity", "Week 12 BPI Intensity", "Baseline BPI Interference", "Week 12 BPI Interference", "Baseline KOOS Summary Score", "Week 12KOOS Summary Score", "WPI Score", "Symptom Severity Score", "Diffused Pain Phenotype", "Baseline Pain Catastrophising", "Week 12 Pain Catastrophising", "Chronic Pain Coping", "Self-Efficacy for Disease Management", "Resiliency", "High Impact Chronic Pain", "Sleep Duration Score", "Age at Randomisation" INTO NAME var VALUE val)
  WHERE val IS NOT NULL AND NOT isnan(val)
),
names AS (SELECT * FROM (VALUES ('Sex', 0), ('Ethnicity', 1), ('Race', 2), ('PROMIS Fatigue Score', 3), ('PROMIS Sleep Disturbance Score', 4), ('PROMIS Physical Function Score', 5), ('PGIC', 6), ('Baseline BPI Intensity', 7), ('Week 12 BPI Intensity', 8), ('Baseline BPI Interference', 9), ('Week 12 BPI Interference', 10), ('Baseline KOOS Summary Score', 11), ('Week 12KOOS Summary Score', 12), ('WPI Score', 13), ('Symptom Severity Score', 14), ('Diffused Pain Phenotype', 15), ('Baseline Pain Catastrophising', 16), ('Week 12 Pain Catastrophising', 17), ('Chronic Pain Coping', 18), ('Self-Efficacy for Disease Management', 19), ('Resiliency', 20), ('High Impact Chronic Pain', 21), ('Sleep Duration Score', 22), ('Age at Randomisation', 23)) t(var, i)),
grid AS (SELECT a.var AS var1, b.var AS var2 FROM names a, names b WHERE TRUE),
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

SELECT var1, var2, n_pairs, abs(r) AS abs_r,
       CASE WHEN r IS NOT NULL THEN printf('%.2f', CAST(round_even(CAST(abs(r) AS DECIMAL(38, 12)), 2) AS DOUBLE)) END AS label
FROM r
