SELECT * EXCLUDE (export_id, exported_at) FROM stream_crm_leads
