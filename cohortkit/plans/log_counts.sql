SELECT SubjectID, CAST(count(*) AS BIGINT) AS n FROM form_entries WHERE FormName = 'opioidlog' GROUP BY SubjectID
