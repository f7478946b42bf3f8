SELECT hcp_id, tenure_days, low_flags_sum FROM {{persona_scorecard}}
