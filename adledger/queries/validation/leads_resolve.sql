SELECT
    record_id,
    CASE WHEN json_exists(document, '$.leads') THEN 'leads'
         WHEN json_exists(document, '$.actions') THEN 'actions'
         ELSE 'none' END AS source_field,
    if(source_field = 'leads', own.leads, loading.leads) AS extraction_leads,
    loading.leads AS loading_leads,
    extraction_leads IS NOT DISTINCT FROM loading_leads AS agree
FROM record_objects
JOIN leads_from_actions loading USING (record_id)
JOIN lead_counts own USING (record_id)
WHERE own.field = 'leads'
