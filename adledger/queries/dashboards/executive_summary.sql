SELECT
    if(grain = '', 'total', split_part(grain, ' ', -1)) AS level,
    month, office, platform, spend, impressions, clicks, leads, cpl, ctr_pct
FROM spend_totals
WHERE grain IN ('', 'month', 'month office', 'month office platform')
