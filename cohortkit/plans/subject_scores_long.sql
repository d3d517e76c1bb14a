SELECT SubjectID, variable, CASE WHEN NOT isnan(value) THEN value END AS value
FROM (SELECT SubjectID, P2PROMISFat4aTScore, P2BLPROMISSlpDist6TScore, P2BLPROMISPhysFx6TScore, P2W12PGIC, P2BLBPIIntensScore, P2W12BPIIntensScore_both, P2BLBPIInterferScore, P2W12BPIInterferScore, P2BLKOOSSummScore, P2W12KOOSSummScore, P2WPIPast7DayScore, P2SympSevrPast6MoScore, P2WPITotalScore, P2BLPCQTotalScore, P2W12PCQTotalScore, P2BLCPCIsummaryScore, P2BLASESscore, P2CDRISCScore, P2BLHighImpChronPainYN, P2BLSleepDurationCat FROM subjects) UNPIVOT INCLUDE NULLS (value FOR variable IN (P2PROMISFat4aTScore, P2BLPROMISSlpDist6TScore, P2BLPROMISPhysFx6TScore, P2W12PGIC, P2BLBPIIntensScore, P2W12BPIIntensScore_both, P2BLBPIInterferScore, P2W12BPIInterferScore, P2BLKOOSSummScore, P2W12KOOSSummScore, P2WPIPast7DayScore, P2SympSevrPast6MoScore, P2WPITotalScore, P2BLPCQTotalScore, P2W12PCQTotalScore, P2BLCPCIsummaryScore, P2BLASESscore, P2CDRISCScore, P2BLHighImpChronPainYN, P2BLSleepDurationCat))
