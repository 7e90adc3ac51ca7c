-- The pulls that fail, without the free text that says why.
SELECT account_id, run_at FROM api_replies
EXCEPT
SELECT account_id, run_at FROM pull_pages
