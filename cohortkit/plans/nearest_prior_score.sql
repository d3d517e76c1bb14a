WITH s AS (
WITH b AS (
  SELECT nullif(SubjectID, '') AS SubjectID, nullif(StudyEvent, '') AS StudyEvent, nullif(_TDATE, '') AS _TDATE, nullif(_AVERAGE, '') AS _AVERAGE
  FROM bpi_entries WHERE StudyEvent = 'P2 BPI Online Assessment (ALL)'
), j AS (
  SELECT s.SubjectID, s.P2RANDOMDATE, s.P2InterventionDate, CAST(s.P2RANDOMDATE - s.P2InterventionDate AS INTEGER) AS Interval_RandtoInter,
         s.P2Direct, s.P2InterventionDate IS NOT NULL AS Treated, b.StudyEvent, CAST(try_strptime(regexp_extract(replace(b._TDATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) AS Yourk_Date, b._AVERAGE
  FROM b JOIN subjects s ON b.SubjectID = s.SubjectID
)
SELECT SubjectID, P2RANDOMDATE, P2InterventionDate, Interval_RandtoInter, P2Direct, Treated, StudyEvent, Yourk_Date,
       CAST(P2RANDOMDATE - Yourk_Date AS INTEGER) AS Interval_YOURKtoRand, CAST(P2InterventionDate - Yourk_Date AS INTEGER) AS Interval_YOURKtoInter,
       _AVERAGE
FROM j),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SubjectID ORDER BY Interval_YOURKtoInter ASC NULLS LAST, _AVERAGE ASC NULLS LAST, Yourk_Date ASC NULLS LAST) AS rn
    FROM s WHERE Interval_YOURKtoInter > 0 OR Interval_YOURKtoInter IS NULL
  ) WHERE rn = 1
)
SELECT SubjectID, P2RANDOMDATE, P2InterventionDate, Interval_RandtoInter, P2Direct, Treated, StudyEvent, Yourk_Date,
       Interval_YOURKtoRand, Interval_YOURKtoInter, _AVERAGE
FROM c
WHERE ((Interval_YOURKtoInter > 0 AND Interval_YOURKtoInter < 30) OR Interval_YOURKtoInter IS NULL) AND _AVERAGE IS NOT NULL
