SELECT * FROM (SELECT f.SubjectID, (CASE WHEN regexp_full_match(trim(f._TOTALOPIOIDCALC), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._TOTALOPIOIDCALC) AS DOUBLE) END) AS Total_Daily_Opioid_Dose
FROM form_entries f WHERE f.FormName = 'p2screen' AND f.SubjectID IN (SELECT SubjectID FROM subjects)) WHERE Total_Daily_Opioid_Dose IS NOT NULL AND Total_Daily_Opioid_Dose <> 0
