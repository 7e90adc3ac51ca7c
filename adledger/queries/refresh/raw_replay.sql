SELECT * EXCLUDE (account_id, run_day)
FROM batch_facts
WHERE platform = 'facebook'
QUALIFY row_number() OVER (
    PARTITION BY date, campaign_id, ad_set_id ORDER BY updated_at DESC, account_id DESC
) = 1
