WITH v AS (SELECT StudyEvent, (CASE WHEN NOT isnan(mBPI) THEN mBPI END) AS m FROM pain_visits),
q AS (SELECT StudyEvent, count(m) AS n, quantile_cont(m, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q FROM v GROUP BY StudyEvent)
SELECT StudyEvent, CAST(n AS BIGINT) AS n, q[1] AS q05, q[2] AS q25, q[3] AS median, q[4] AS q75, q[5] AS q95 FROM q
