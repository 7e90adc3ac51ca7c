SELECT * EXCLUDE (platform) FROM batch_verdicts WHERE platform = 'facebook'
