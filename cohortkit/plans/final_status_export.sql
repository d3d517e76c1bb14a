-- The status texts are never NULL, so a stored NA comes back from the CSV file as text.
SELECT s.SubjectID, s.SiteIDchar, s.P2RANDOMDATE, s.P2InterventionDate, s.P2Direct,
       s.P2InterventionDate IS NOT NULL AS Treated,
       f._FINALSTATUS, f._FINALSTATUSDATE, f._DCSTATUS, f._DCINSURDENIALDATE, f._DCINSURANCEREASON, f._DCINSURANCEDETAILS
FROM subjects s JOIN status_final f ON s.SubjectID = f.SubjectID
WHERE (CASE WHEN regexp_full_match(trim(f._FINALSTATUS), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._FINALSTATUS) AS DOUBLE) END) = 2 AND (CASE WHEN regexp_full_match(trim(f._DCSTATUS), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f._DCSTATUS) AS DOUBLE) END) = 2
