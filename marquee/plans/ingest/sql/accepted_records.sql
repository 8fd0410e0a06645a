-- uses: parse_landed_records
SELECT p.* EXCLUDE (reject_reason), feed, landed_at
FROM parse_landed_records p JOIN landed_movies USING (record_id)
WHERE reject_reason IS NULL
