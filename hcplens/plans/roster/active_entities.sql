SELECT hcp_id, join_date FROM {{roster_canonical}} WHERE status = 'Active'
