SELECT Phase, RedcapID, CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects, string_agg(DISTINCT SubjectID, ', ' ORDER BY SubjectID) AS subjects
FROM eligibility_links WHERE trim(RedcapID) <> ''
GROUP BY Phase, RedcapID HAVING count(DISTINCT SubjectID) > 1
