WITH f AS (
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
)
SELECT Sex, CAST(count(*) AS BIGINT) AS n, CAST(count("Age at Randomisation") AS BIGINT) AS n_age,
       avg("Age at Randomisation") AS mean_age, stddev_samp("Age at Randomisation") AS sd_age,
       min("Age at Randomisation") AS min_age, quantile_cont("Age at Randomisation", 0.5) AS median_age,
       max("Age at Randomisation") AS max_age
FROM f GROUP BY Sex
