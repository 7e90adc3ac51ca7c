SELECT * EXCLUDE (platform, errors) FROM typed_records WHERE platform = 'facebook' AND errors = ''
