-- Every message of the feed with its typed state, or the reason for its rejection.
WITH bodies AS (
    SELECT *, TRY_CAST(payload AS JSON) AS body FROM request_feed
),
fields AS (
    SELECT message_id, entry.key AS name, last(entry.value ->> '$' ORDER BY entry.id) AS text,
           try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') AS clock,
           text IS NULL OR ifnull(strftime(clock, '%Y-%m-%dT%H:%M:%SZ') = text, false)
               AND year(clock) > 0 AS is_time
    FROM (SELECT * FROM bodies WHERE json_type(body) = 'OBJECT'), json_each(body) AS entry
    GROUP BY message_id, name
),
states AS (
    SELECT
        message_id,
        timezone('UTC', any_value(clock) FILTER (name = 'created_date')) AS created_date,
        timezone('UTC', any_value(clock) FILTER (name = 'closed_date')) AS closed_date,
        any_value(text) FILTER (name = 'agency') AS agency,
        any_value(text) FILTER (name = 'complaint_type') AS complaint_type,
        bool_or(name IN ('created_date', 'closed_date') AND NOT is_time) AS bad_time
    FROM fields
    GROUP BY message_id
),
judged AS (
    SELECT *, CASE
        WHEN unique_key IS NULL THEN 'no_key'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN bad_time THEN 'bad_time'
    END AS reject_reason
    FROM bodies LEFT JOIN states USING (message_id)
)
SELECT message_id, unique_key, sent_at,
       if(reject_reason IS NULL, COLUMNS('^(.*_date|agency|complaint_type)$'), NULL) AS '\0',
       reject_reason
FROM judged
