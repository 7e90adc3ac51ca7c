SELECT *, (DATE '2026-04-01' - date)::INT AS age_days
FROM raw_ads
WHERE date BETWEEN DATE '2026-03-25' AND DATE '2026-04-01'
