-- Each message once.
SELECT DISTINCT message_id, publish_ts, data FROM breadcrumb_messages
