SELECT office, month, campaigns, spend, impressions, clicks, leads, cpl, ctr_pct
FROM spend_totals
WHERE grain = 'month office'
