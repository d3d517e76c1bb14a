SELECT SubjectID, SiteIDchar, P2RANDOMDATE, P2InterventionDate, P2Direct,
       CAST(P2RANDOMDATE - P2InterventionDate AS INTEGER) AS Interval_RandtoInter,
       P2InterventionDate IS NOT NULL AS Treated
FROM subjects
