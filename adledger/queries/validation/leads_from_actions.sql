SELECT record_id, lead_type, leads FROM lead_counts WHERE field = 'actions'
