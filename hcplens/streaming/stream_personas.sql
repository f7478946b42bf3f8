SELECT * EXCLUDE (low_flags_sum, rule_no) FROM {{persona_scorecard}}
