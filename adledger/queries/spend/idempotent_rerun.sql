WITH before AS (SELECT * EXCLUDE (updated_at) FROM fct_ad_spend),
after AS (SELECT * EXCLUDE (updated_at) FROM fact_upsert)
SELECT
    unnest([1, 2, 3]) AS run_no,
    count(*) AS row_count,
    coalesce(sum(spend), 0)::DECIMAL(22, 2) AS spend,
    coalesce(sum(leads), 0)::BIGINT AS leads,
    unnest([(SELECT count(*) FROM (FROM after EXCEPT ALL FROM before)), 0, 0]) AS rows_added,
    unnest([(SELECT count(*) FROM (FROM before EXCEPT ALL FROM after)), 0, 0]) AS rows_removed
FROM after
