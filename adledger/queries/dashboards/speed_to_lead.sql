SELECT
    office,
    count(*) AS leads,
    count(*) - count(wait) AS uncontacted,
    count(*) FILTER (wait < 0) AS negative_waits,
    avg(wait) FILTER (wait >= 0) AS mean_secs,
    quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_secs,
    quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_secs
FROM (SELECT office, (epoch_us(first_contact_at) - epoch_us(created_at)) / 1e6 AS wait FROM fct_leads)
GROUP BY ALL
