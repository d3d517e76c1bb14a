WITH r AS (
  SELECT DISTINCT SubjectID, CAST(try_strptime(regexp_extract(replace(_HEIGHT_WEIGHT_DATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) AS measure_date, _HEIGHT_LENGTH, _WEIGHT FROM insurance_forms
), k AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY SubjectID ORDER BY measure_date DESC NULLS LAST) AS rk FROM r WHERE measure_date IS NOT NULL) WHERE rk = 1
)
SELECT s.SubjectID, s.P2RANDOMDATE, s.P2InterventionDate, CAST(s.P2RANDOMDATE - s.P2InterventionDate AS INTEGER) AS Interval_RandtoInter,
       k.measure_date, k._HEIGHT_LENGTH, k._WEIGHT,
       k.measure_date - s.P2RANDOMDATE <= 180 AS Valid_for_Randomisation,
       k.measure_date - s.P2InterventionDate <= 180 AS Valid_for_Treatment
FROM k JOIN subjects s ON k.SubjectID = s.SubjectID
