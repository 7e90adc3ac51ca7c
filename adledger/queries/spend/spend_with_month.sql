-- The spend fact with the first day of each row's month.
SELECT *, date_trunc('month', date)::DATE AS month FROM fct_ad_spend
