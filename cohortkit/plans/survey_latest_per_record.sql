SELECT record_id, redcap_repeat_instance, screening_timestamp, age_text, knee_side, totalopioid_dailydose_calc, ins_has_coverage, ins_primary_type, ins_medicare_plan, ins_medicaid_plan, ins_ppo_name, ins_hmo_name, ins_other_name, ins_policy_holder, ins_secondary_yn, ins_secondary_type, ins_copay_text, ins_auth_required, ins_verified_by, ins_notes FROM (
  SELECT *, rank() OVER (PARTITION BY record_id ORDER BY redcap_repeat_instance DESC NULLS LAST) AS rk
  FROM survey_responses WHERE trim(record_id) <> ''
) WHERE rk = 1
