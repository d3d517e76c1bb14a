WITH a AS (SELECT DISTINCT StudyEvent AS label FROM pain_visits), b AS (SELECT DISTINCT StudyEvent AS label FROM form_entries)
SELECT coalesce(a.label, b.label) AS label,
       CASE WHEN a.label IS NOT NULL AND b.label IS NOT NULL THEN 'both' WHEN a.label IS NOT NULL THEN 'visits_only' ELSE 'forms_only' END AS side
FROM a FULL OUTER JOIN b ON a.label = b.label
