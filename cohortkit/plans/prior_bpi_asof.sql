WITH v AS (SELECT row_number() OVER () AS rid, SubjectID, StudyEvent, PainImpactDate FROM pain_visits),
b AS (SELECT SubjectID, CAST(try_strptime(regexp_extract(replace(_TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) AS bpi_date, _AVERAGE FROM bpi_entries),
c AS (
  SELECT v.rid, b.bpi_date, CAST(v.PainImpactDate - b.bpi_date AS INTEGER) AS gap_days, b._AVERAGE,
         row_number() OVER (PARTITION BY v.rid ORDER BY v.PainImpactDate - b.bpi_date ASC, b._AVERAGE ASC NULLS LAST) AS rn
  FROM v JOIN b ON v.SubjectID = b.SubjectID
  WHERE v.PainImpactDate - b.bpi_date > 0 AND v.PainImpactDate - b.bpi_date <= 30
)
SELECT v.SubjectID, v.StudyEvent, v.PainImpactDate, c.bpi_date, c.gap_days, c._AVERAGE
FROM v LEFT JOIN (SELECT * FROM c WHERE rn = 1) c ON v.rid = c.rid
