SELECT CASE WHEN t IS NULL OR t = '' THEN NULL
            WHEN contains(t, 'medicare') THEN 'Medicare' WHEN contains(t, 'medicaid') THEN 'Medicaid'
            WHEN contains(t, 'ppo') THEN 'PPO' WHEN contains(t, 'hmo') THEN 'HMO'
            WHEN t = 'none' THEN 'None' ELSE 'Other' END AS category,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT SubjectID) AS BIGINT) AS n_subjects
FROM (SELECT SubjectID, lower(trim(_INSURANCETYPE)) AS t FROM insurance_forms) GROUP BY 1
