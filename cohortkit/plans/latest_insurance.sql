WITH r AS (
  SELECT DISTINCT SubjectID, CAST(try_strptime(regexp_extract(replace(_INS_VERIFY_DATE, '/', '-'), '^(\d{4}-\d{1,2}-\d{1,2})(?: |$)', 1), '%Y-%m-%d') AS DATE) AS verify_date, _MEDINSURANCEYN, _PARTICIPIANTPAY, _INSURANCETYPE, _MEDICARENAME, _MEDICAIDNAME, _PPONAME, _HMONAME, _OTHRINSNAME FROM insurance_forms
), k AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY SubjectID ORDER BY verify_date DESC NULLS LAST) AS rk FROM r WHERE verify_date IS NOT NULL) WHERE rk = 1
)
SELECT s.SubjectID, s.P2RANDOMDATE, s.P2InterventionDate, CAST(s.P2RANDOMDATE - s.P2InterventionDate AS INTEGER) AS Interval_RandtoInter,
       k.verify_date, k._MEDINSURANCEYN,
       k.verify_date - s.P2RANDOMDATE <= 180 AS Valid_for_Randomisation,
       k.verify_date - s.P2InterventionDate <= 180 AS Valid_for_Treatment
FROM k JOIN subjects s ON k.SubjectID = s.SubjectID
