-- Corrupt messages, once per id.
SELECT DISTINCT message_id, publish_ts, data FROM breadcrumb_messages
WHERE NOT (json_valid(data) AND ltrim(data) LIKE '{%')
