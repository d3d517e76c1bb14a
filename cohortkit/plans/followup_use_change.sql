SELECT * FROM (
  SELECT SubjectID, (CASE WHEN (CASE WHEN regexp_full_match(trim(_P2QOPDUSECHNG), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_P2QOPDUSECHNG) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_P2QOPDUSECHNG), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_P2QOPDUSECHNG) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_P2QOPDUSECHNG), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_P2QOPDUSECHNG) AS DOUBLE) END)) AS INTEGER) END) AS _P2QOPDUSECHNG, (CASE WHEN (CASE WHEN regexp_full_match(trim(_P2QOPDUNRELATED), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_P2QOPDUNRELATED) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_P2QOPDUNRELATED), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_P2QOPDUNRELATED) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_P2QOPDUNRELATED), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_P2QOPDUNRELATED) AS DOUBLE) END)) AS INTEGER) END) AS _P2QOPDUNRELATED
  FROM form_entries
  WHERE FormName = 'p2painq' AND StudyEvent = 'P2 Week 12 Follow-up' AND SubjectID IN (SELECT SubjectID FROM subjects)
) WHERE _P2QOPDUSECHNG IN (1, 2)
