SELECT * EXCLUDE (account_id, extracted_at, errors) FROM typed_records WHERE errors = ''
