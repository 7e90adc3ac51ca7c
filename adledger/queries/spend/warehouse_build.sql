SELECT 'stg_ads' AS model, 'raw' AS layer, 'view' AS materialization, count(*) AS row_count FROM stg_ads
UNION ALL SELECT 'stg_crm_leads', 'raw', 'view', count(*) FROM stg_crm_leads
UNION ALL SELECT 'fct_ad_spend', 'dw', 'incremental', count(*) FROM fct_ad_spend
UNION ALL SELECT 'fct_leads', 'dw', 'incremental', count(*) FROM fct_leads
UNION ALL SELECT 'fct_contracts', 'dw', 'incremental', count(*) FROM fct_contracts
UNION ALL SELECT 'rpt_cpl_daily', 'dw', 'incremental', count(*) FROM rpt_cpl_daily
UNION ALL SELECT 'rpt_office_monthly', 'dw', 'incremental', count(*) FROM rpt_office_monthly
UNION ALL SELECT 'dim_campaign', 'dw', 'table', count(*) FROM dim_campaign
UNION ALL SELECT 'dim_office', 'dw', 'table', count(*) FROM dim_office
UNION ALL SELECT 'dim_counselor_scd2', 'dw', 'table', count(*) FROM dim_counselor_scd2
