SELECT DISTINCT * FROM pain_visits
