SELECT hcp_id, persona FROM {{persona_scorecard}}
