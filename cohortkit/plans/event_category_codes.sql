WITH f AS (SELECT StudyEvent, min(PainImpactDate) AS first_seen FROM pain_visits GROUP BY StudyEvent)
SELECT StudyEvent, first_seen, CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, StudyEvent ASC NULLS LAST) AS INTEGER) AS code FROM f
