WITH c AS (
  SELECT SubjectID, P2RANDOMDATE, P2InterventionDate, CAST(P2RANDOMDATE - P2InterventionDate AS INTEGER) AS Interval_RandtoInter,
         P2Direct, TRUE AS Treated
  FROM subjects WHERE P2InterventionDate IS NOT NULL
), r AS (
  SELECT c.*, CASE WHEN v.StudyEvent IN ('P2 Online Direct Recruit Assessments', 'P2 Online Sequential Recruits Assessments') THEN 'Randomisation' ELSE 'Baseline' END AS event,
         v.PainImpactDate,
         CAST(c.P2RANDOMDATE - v.PainImpactDate AS INTEGER) AS Interval_PItoRand,
         CAST(c.P2InterventionDate - v.PainImpactDate AS INTEGER) AS Interval_PItoInter,
         (CASE WHEN NOT isnan(v.BPIintensScore_Orig) THEN v.BPIintensScore_Orig END) AS BPI_Intensity, (CASE WHEN NOT isnan(v.BPIintensScore) THEN v.BPIintensScore END) AS mBPI,
         (CASE WHEN NOT isnan(v.BPIinterferScore) THEN v.BPIinterferScore END) AS BPIinterferScore, (CASE WHEN NOT isnan(v.KOOSPainScaleScore) THEN v.KOOSPainScaleScore END) AS KOOSPainScaleScore, (CASE WHEN NOT isnan(v.KOOSFuncScaleScore) THEN v.KOOSFuncScaleScore END) AS KOOSFuncScaleScore, (CASE WHEN NOT isnan(v.KOOSQOLScaleScore) THEN v.KOOSQOLScaleScore END) AS KOOSQOLScaleScore, (CASE WHEN NOT isnan(v.KOOSSummScore) THEN v.KOOSSummScore END) AS KOOSSummScore, (CASE WHEN NOT isnan(v.PCQTotalScore) THEN v.PCQTotalScore END) AS PCQTotalScore
  FROM pain_visits v JOIN c ON v.SubjectID = c.SubjectID
  WHERE v.StudyEvent IN ('P2 Online Direct Recruit Assessments', 'P2 Online Sequential Recruits Assessments', 'P2 Baseline')
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SubjectID, event ORDER BY PainImpactDate DESC NULLS LAST, BPI_Intensity DESC NULLS LAST, mBPI DESC NULLS LAST, BPIinterferScore DESC NULLS LAST, KOOSPainScaleScore DESC NULLS LAST, KOOSFuncScaleScore DESC NULLS LAST, KOOSQOLScaleScore DESC NULLS LAST, KOOSSummScore DESC NULLS LAST, PCQTotalScore DESC NULLS LAST) AS rn FROM r) WHERE rn = 1
), wide AS (
  SELECT SubjectID, P2RANDOMDATE, P2InterventionDate, Interval_RandtoInter, P2Direct, Treated,
         max(CASE WHEN event = 'Randomisation' THEN PainImpactDate END) AS PainImpactDate_Randomisation, max(CASE WHEN event = 'Baseline' THEN PainImpactDate END) AS PainImpactDate_Baseline, max(CASE WHEN event = 'Randomisation' THEN Interval_PItoRand END) AS Interval_PItoRand_Randomisation, max(CASE WHEN event = 'Baseline' THEN Interval_PItoRand END) AS Interval_PItoRand_Baseline, max(CASE WHEN event = 'Randomisation' THEN Interval_PItoInter END) AS Interval_PItoInter_Randomisation, max(CASE WHEN event = 'Baseline' THEN Interval_PItoInter END) AS Interval_PItoInter_Baseline, max(CASE WHEN event = 'Randomisation' THEN BPI_Intensity END) AS BPI_Intensity_Randomisation, max(CASE WHEN event = 'Baseline' THEN BPI_Intensity END) AS BPI_Intensity_Baseline, max(CASE WHEN event = 'Randomisation' THEN mBPI END) AS mBPI_Randomisation, max(CASE WHEN event = 'Baseline' THEN mBPI END) AS mBPI_Baseline, max(CASE WHEN event = 'Randomisation' THEN BPIinterferScore END) AS BPIinterferScore_Randomisation, max(CASE WHEN event = 'Baseline' THEN BPIinterferScore END) AS BPIinterferScore_Baseline, max(CASE WHEN event = 'Randomisation' THEN KOOSPainScaleScore END) AS KOOSPainScaleScore_Randomisation, max(CASE WHEN event = 'Baseline' THEN KOOSPainScaleScore END) AS KOOSPainScaleScore_Baseline, max(CASE WHEN event = 'Randomisation' THEN KOOSFuncScaleScore END) AS KOOSFuncScaleScore_Randomisation, max(CASE WHEN event = 'Baseline' THEN KOOSFuncScaleScore END) AS KOOSFuncScaleScore_Baseline, max(CASE WHEN event = 'Randomisation' THEN KOOSQOLScaleScore END) AS KOOSQOLScaleScore_Randomisation, max(CASE WHEN event = 'Baseline' THEN KOOSQOLScaleScore END) AS KOOSQOLScaleScore_Baseline, max(CASE WHEN event = 'Randomisation' THEN KOOSSummScore END) AS KOOSSummScore_Randomisation, max(CASE WHEN event = 'Baseline' THEN KOOSSummScore END) AS KOOSSummScore_Baseline, max(CASE WHEN event = 'Randomisation' THEN PCQTotalScore END) AS PCQTotalScore_Randomisation, max(CASE WHEN event = 'Baseline' THEN PCQTotalScore END) AS PCQTotalScore_Baseline
  FROM one GROUP BY SubjectID, P2RANDOMDATE, P2InterventionDate, Interval_RandtoInter, P2Direct, Treated
)
SELECT SubjectID, P2RANDOMDATE, P2InterventionDate, Interval_RandtoInter, P2Direct, Treated,
       PainImpactDate_Randomisation, PainImpactDate_Baseline, Interval_PItoRand_Randomisation, Interval_PItoRand_Baseline, Interval_PItoInter_Randomisation, Interval_PItoInter_Baseline, BPI_Intensity_Randomisation, BPI_Intensity_Baseline, mBPI_Randomisation, mBPI_Baseline, BPIinterferScore_Randomisation, BPIinterferScore_Baseline, KOOSPainScaleScore_Randomisation, KOOSPainScaleScore_Baseline, KOOSFuncScaleScore_Randomisation, KOOSFuncScaleScore_Baseline, KOOSQOLScaleScore_Randomisation, KOOSQOLScaleScore_Baseline, KOOSSummScore_Randomisation, KOOSSummScore_Baseline, PCQTotalScore_Randomisation, PCQTotalScore_Baseline,
       PainImpactDate_Randomisation IS NOT NULL AS PainImpactDate_Randomisation_Present, Interval_PItoRand_Randomisation IS NOT NULL AS Interval_PItoRand_Randomisation_Present, Interval_PItoInter_Randomisation IS NOT NULL AS Interval_PItoInter_Randomisation_Present, BPI_Intensity_Randomisation IS NOT NULL AS BPI_Intensity_Randomisation_Present, mBPI_Randomisation IS NOT NULL AS mBPI_Randomisation_Present, BPIinterferScore_Randomisation IS NOT NULL AS BPIinterferScore_Randomisation_Present, KOOSPainScaleScore_Randomisation IS NOT NULL AS KOOSPainScaleScore_Randomisation_Present, KOOSFuncScaleScore_Randomisation IS NOT NULL AS KOOSFuncScaleScore_Randomisation_Present, KOOSQOLScaleScore_Randomisation IS NOT NULL AS KOOSQOLScaleScore_Randomisation_Present, KOOSSummScore_Randomisation IS NOT NULL AS KOOSSummScore_Randomisation_Present, PCQTotalScore_Randomisation IS NOT NULL AS PCQTotalScore_Randomisation_Present, PainImpactDate_Baseline IS NOT NULL AS PainImpactDate_Baseline_Present, Interval_PItoRand_Baseline IS NOT NULL AS Interval_PItoRand_Baseline_Present, Interval_PItoInter_Baseline IS NOT NULL AS Interval_PItoInter_Baseline_Present, BPI_Intensity_Baseline IS NOT NULL AS BPI_Intensity_Baseline_Present, mBPI_Baseline IS NOT NULL AS mBPI_Baseline_Present, BPIinterferScore_Baseline IS NOT NULL AS BPIinterferScore_Baseline_Present, KOOSPainScaleScore_Baseline IS NOT NULL AS KOOSPainScaleScore_Baseline_Present, KOOSFuncScaleScore_Baseline IS NOT NULL AS KOOSFuncScaleScore_Baseline_Present, KOOSQOLScaleScore_Baseline IS NOT NULL AS KOOSQOLScaleScore_Baseline_Present, KOOSSummScore_Baseline IS NOT NULL AS KOOSSummScore_Baseline_Present, PCQTotalScore_Baseline IS NOT NULL AS PCQTotalScore_Baseline_Present
FROM wide
