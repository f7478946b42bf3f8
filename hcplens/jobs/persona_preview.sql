SELECT * FROM {{persona_output}} ORDER BY hcp_id LIMIT 100
