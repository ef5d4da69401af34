-- The newest accepted message of each request.
SELECT DISTINCT ON (unique_key) *
FROM feed_ingest
WHERE reject_reason IS NULL
ORDER BY sent_at DESC, message_id DESC
