-- The current transform response of every address, with its verdict and named fields.
-- uses: judged_attempts
SELECT * FROM judged_attempts QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY uri, transform_key)
