SELECT SubjectID, Total_Daily_Opioid_Dose, Total_Daily_Opioid_Dose IS NOT NULL AS Opioid, 'screening_form' AS source FROM (SELECT * FROM (SELECT f.SubjectID, (CASE WHEN regexp_full_match(trim(f._TOTALOPIOIDCALC), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._TOTALOPIOIDCALC) AS DOUBLE) END) AS Total_Daily_Opioid_Dose
FROM form_entries f WHERE f.FormName = 'p2screen' AND f.SubjectID IN (SELECT SubjectID FROM subjects)) WHERE Total_Daily_Opioid_Dose IS NOT NULL AND Total_Daily_Opioid_Dose <> 0)
UNION ALL
SELECT SubjectID, Total_Daily_Opioid_Dose, Total_Daily_Opioid_Dose IS NOT NULL AS Opioid, 'survey' AS source FROM (
SELECT SubjectID, Total_Daily_Opioid_Dose FROM (
  SELECT p.SubjectID, (CASE WHEN regexp_full_match(trim(p.totalopioid_dailydose_calc), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(p.totalopioid_dailydose_calc) AS DOUBLE) END) AS Total_Daily_Opioid_Dose,
         rank() OVER (PARTITION BY p.SubjectID ORDER BY p.redcap_repeat_instance DESC NULLS LAST) AS rk
  FROM (
    SELECT l.SubjectID, r.* FROM eligibility_links l JOIN survey_responses r ON l.RedcapID = r.record_id
    WHERE l.Phase = 'P2' AND trim(l.RedcapID) <> '' AND l.SubjectID IN (SELECT SubjectID FROM subjects)
  ) p
) WHERE rk = 1 AND Total_Daily_Opioid_Dose IS NOT NULL AND Total_Daily_Opioid_Dose <> 0
)
