SELECT * EXCLUDE (opened_but_not_delivered) FROM {{email_txn_rollup}} WHERE opened_but_not_delivered
