SELECT abs(P2RANDOMDATE - P2InterventionDate) > 180 AS over_180, CAST(count(*) AS BIGINT) AS n
FROM subjects GROUP BY 1
