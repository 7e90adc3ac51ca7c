WITH changed AS (
    SELECT * FROM batch_facts
    WHERE platform = 'facebook'
    QUALIFY [spend, impressions, clicks, leads] IS DISTINCT FROM lag([spend, impressions, clicks, leads])
        OVER (PARTITION BY date, campaign_id, ad_set_id ORDER BY updated_at, account_id)
)
SELECT
    date, campaign_id, ad_set_id,
    (row_number() OVER in_order)::INT AS version,
    updated_at AS extracted_at,
    spend, impressions, clicks, leads,
    (spend - lag(spend) OVER in_order)::DECIMAL(22, 2) AS spend_change,
    leads - lag(leads) OVER in_order AS leads_change
FROM changed
WINDOW in_order AS (PARTITION BY date, campaign_id, ad_set_id ORDER BY updated_at, account_id)
