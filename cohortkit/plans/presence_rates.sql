SELECT column_name, n_present, n_present / total AS share_present FROM (
SELECT 'SiteIDchar' AS column_name, CAST(count(*) FILTER (WHERE SiteIDchar IS NOT NULL AND SiteIDchar <> '') AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'Sex' AS column_name, CAST(count(*) FILTER (WHERE Sex IS NOT NULL AND Sex <> '') AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2RANDOMDATE' AS column_name, CAST(count(*) FILTER (WHERE P2RANDOMDATE IS NOT NULL) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2InterventionDate' AS column_name, CAST(count(*) FILTER (WHERE P2InterventionDate IS NOT NULL) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'DOB' AS column_name, CAST(count(*) FILTER (WHERE DOB IS NOT NULL) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2Direct' AS column_name, CAST(count(*) FILTER (WHERE P2Direct IS NOT NULL AND NOT isnan(P2Direct)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'Ethnic' AS column_name, CAST(count(*) FILTER (WHERE Ethnic IS NOT NULL AND NOT isnan(Ethnic)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'Race' AS column_name, CAST(count(*) FILTER (WHERE Race IS NOT NULL AND NOT isnan(Race)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'BMI' AS column_name, CAST(count(*) FILTER (WHERE BMI IS NOT NULL AND NOT isnan(BMI)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2PROMISFat4aTScore' AS column_name, CAST(count(*) FILTER (WHERE P2PROMISFat4aTScore IS NOT NULL AND NOT isnan(P2PROMISFat4aTScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLPROMISSlpDist6TScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLPROMISSlpDist6TScore IS NOT NULL AND NOT isnan(P2BLPROMISSlpDist6TScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLPROMISPhysFx6TScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLPROMISPhysFx6TScore IS NOT NULL AND NOT isnan(P2BLPROMISPhysFx6TScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2W12PGIC' AS column_name, CAST(count(*) FILTER (WHERE P2W12PGIC IS NOT NULL AND NOT isnan(P2W12PGIC)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLBPIIntensScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLBPIIntensScore IS NOT NULL AND NOT isnan(P2BLBPIIntensScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2W12BPIIntensScore_both' AS column_name, CAST(count(*) FILTER (WHERE P2W12BPIIntensScore_both IS NOT NULL AND NOT isnan(P2W12BPIIntensScore_both)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLBPIInterferScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLBPIInterferScore IS NOT NULL AND NOT isnan(P2BLBPIInterferScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2W12BPIInterferScore' AS column_name, CAST(count(*) FILTER (WHERE P2W12BPIInterferScore IS NOT NULL AND NOT isnan(P2W12BPIInterferScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLKOOSSummScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLKOOSSummScore IS NOT NULL AND NOT isnan(P2BLKOOSSummScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2W12KOOSSummScore' AS column_name, CAST(count(*) FILTER (WHERE P2W12KOOSSummScore IS NOT NULL AND NOT isnan(P2W12KOOSSummScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2WPIPast7DayScore' AS column_name, CAST(count(*) FILTER (WHERE P2WPIPast7DayScore IS NOT NULL AND NOT isnan(P2WPIPast7DayScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2SympSevrPast6MoScore' AS column_name, CAST(count(*) FILTER (WHERE P2SympSevrPast6MoScore IS NOT NULL AND NOT isnan(P2SympSevrPast6MoScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2WPITotalScore' AS column_name, CAST(count(*) FILTER (WHERE P2WPITotalScore IS NOT NULL AND NOT isnan(P2WPITotalScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLPCQTotalScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLPCQTotalScore IS NOT NULL AND NOT isnan(P2BLPCQTotalScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2W12PCQTotalScore' AS column_name, CAST(count(*) FILTER (WHERE P2W12PCQTotalScore IS NOT NULL AND NOT isnan(P2W12PCQTotalScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLCPCIsummaryScore' AS column_name, CAST(count(*) FILTER (WHERE P2BLCPCIsummaryScore IS NOT NULL AND NOT isnan(P2BLCPCIsummaryScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLASESscore' AS column_name, CAST(count(*) FILTER (WHERE P2BLASESscore IS NOT NULL AND NOT isnan(P2BLASESscore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2CDRISCScore' AS column_name, CAST(count(*) FILTER (WHERE P2CDRISCScore IS NOT NULL AND NOT isnan(P2CDRISCScore)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLHighImpChronPainYN' AS column_name, CAST(count(*) FILTER (WHERE P2BLHighImpChronPainYN IS NOT NULL AND NOT isnan(P2BLHighImpChronPainYN)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
UNION ALL
SELECT 'P2BLSleepDurationCat' AS column_name, CAST(count(*) FILTER (WHERE P2BLSleepDurationCat IS NOT NULL AND NOT isnan(P2BLSleepDurationCat)) AS BIGINT) AS n_present, CAST(count(*) AS DOUBLE) AS total FROM subjects
) t
