SELECT SubjectID, StudyEvent, _TDATE, CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) AS entry_date, _AVERAGE, (CASE WHEN regexp_full_match(trim(_AVERAGE), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_AVERAGE) AS DOUBLE) END) AS average, (CASE WHEN (CASE WHEN regexp_full_match(trim(_AVERAGE), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_AVERAGE) AS DOUBLE) END) > -2147483649 AND (CASE WHEN regexp_full_match(trim(_AVERAGE), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_AVERAGE) AS DOUBLE) END) < 2147483648 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(_AVERAGE), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(_AVERAGE) AS DOUBLE) END)) AS INTEGER) END) AS average_int
FROM bpi_entries
