SELECT SubjectID, StudyEvent, (CASE WHEN (CASE WHEN regexp_full_match(trim(_CHK10), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK10) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_CHK10), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK10) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_CHK10), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK10) AS DOUBLE) END)) AS INTEGER) END) AS _CHK10, (CASE WHEN (CASE WHEN regexp_full_match(trim(_CHK11), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK11) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_CHK11), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK11) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_CHK11), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK11) AS DOUBLE) END)) AS INTEGER) END) AS _CHK11, (CASE WHEN (CASE WHEN regexp_full_match(trim(_CHK12), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK12) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_CHK12), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK12) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_CHK12), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK12) AS DOUBLE) END)) AS INTEGER) END) AS _CHK12, (CASE WHEN (CASE WHEN regexp_full_match(trim(_CHK13), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK13) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_CHK13), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK13) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_CHK13), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK13) AS DOUBLE) END)) AS INTEGER) END) AS _CHK13, (CASE WHEN (CASE WHEN regexp_full_match(trim(_CHK14), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK14) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_CHK14), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK14) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_CHK14), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK14) AS DOUBLE) END)) AS INTEGER) END) AS _CHK14, (CASE WHEN (CASE WHEN regexp_full_match(trim(_CHK15), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK15) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_CHK15), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK15) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_CHK15), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_CHK15) AS DOUBLE) END)) AS INTEGER) END) AS _CHK15
FROM form_entries
WHERE FormName = 'checklist' AND SubjectID IN (SELECT SubjectID FROM subjects)
  AND StudyEvent IN ('P2 Online Direct Recruit Assessments', 'P2 Online Sequential Recruits Assessments', 'P2 Pre-Intervention',
                     'P2 Screening (Direct Recruits)', 'P2 Screening (Sequential Recruits)', 'P2 Week 12 Follow-up',
                     'P2 Week 4 Follow-up', 'P2 Week 8 Follow-up')
