SELECT * FROM (
  SELECT SubjectID, StudyEvent, _TDATE, (CASE WHEN (CASE WHEN regexp_full_match(trim(_OPIOIDUSEREPORT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSEREPORT) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_OPIOIDUSEREPORT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSEREPORT) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_OPIOIDUSEREPORT), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSEREPORT) AS DOUBLE) END)) AS INTEGER) END) AS _OPIOIDUSEREPORT, (CASE WHEN (CASE WHEN regexp_full_match(trim(_OPIOIDUSERECORD), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSERECORD) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_OPIOIDUSERECORD), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSERECORD) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_OPIOIDUSERECORD), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_OPIOIDUSERECORD) AS DOUBLE) END)) AS INTEGER) END) AS _OPIOIDUSERECORD
  FROM form_entries
  WHERE FormName = 'checklist' AND StudyEvent = 'P2 Pre-Intervention' AND SubjectID IN (SELECT SubjectID FROM subjects)
) WHERE _OPIOIDUSEREPORT IS NOT NULL AND _OPIOIDUSEREPORT <> 0
