-- The elements of every complete pull, without their JSON text.
SELECT p.account_id, run_at, page_no, position, ad_id, date_start
FROM pull_pages p
JOIN page_elements USING (response_id)
