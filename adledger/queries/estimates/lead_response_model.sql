SELECT
    platform, office,
    count(*) AS fact_rows,
    if(min(spend) < max(spend), regr_slope(leads, spend), NULL) AS slope,
    avg(leads) - slope * avg(spend) AS intercept,
    if(min(spend) < max(spend) AND min(leads) < max(leads), regr_r2(leads, spend), NULL) AS r_squared,
    if(slope > 0, 1 / slope, NULL) AS marginal_cpl
FROM fct_ad_spend
GROUP BY platform, office
