WITH rec AS (
  SELECT SubjectID, CASE WHEN P2Direct = 1 THEN 'direct' ELSE 'sequential' END AS route,
         CASE WHEN P2Direct = 1 THEN 'P2' ELSE 'P1' END AS phase
  FROM subjects WHERE P2Direct = 1 OR P2Direct = 0
), paired AS (
  SELECT rec.SubjectID, rec.route, r.*
  FROM rec JOIN eligibility_links l ON l.SubjectID = rec.SubjectID AND l.Phase = rec.phase
  JOIN survey_responses r ON l.RedcapID = r.record_id
  WHERE trim(l.RedcapID) <> ''
), kept AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY SubjectID, route ORDER BY screening_timestamp DESC NULLS LAST) AS rk FROM paired) WHERE rk = 1
)
SELECT rec.route, rec.SubjectID, kept.ins_has_coverage, kept.ins_primary_type, kept.ins_medicare_plan, kept.ins_medicaid_plan, kept.ins_ppo_name, kept.ins_hmo_name, kept.ins_other_name, kept.ins_policy_holder, kept.ins_secondary_yn, kept.ins_secondary_type, kept.ins_copay_text, kept.ins_auth_required, kept.ins_verified_by, kept.ins_notes
FROM rec LEFT JOIN kept ON rec.SubjectID = kept.SubjectID AND rec.route = kept.route
