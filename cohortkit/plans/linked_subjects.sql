WITH RECURSIVE people AS (SELECT DISTINCT SubjectID FROM eligibility_links WHERE SubjectID IS NOT NULL),
links AS (
    SELECT DISTINCT a.SubjectID AS a, b.SubjectID AS b FROM eligibility_links a JOIN eligibility_links b USING (RedcapID)
    WHERE trim(RedcapID) <> '' AND a.SubjectID <> b.SubjectID),
reach AS (SELECT SubjectID AS a, SubjectID AS b FROM people UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS SubjectID, min(b) AS group_id, count(*) AS n_subjects, count(s.SubjectID) AS n_randomised
FROM reach LEFT JOIN (SELECT DISTINCT SubjectID FROM subjects) s ON b = s.SubjectID GROUP BY a
