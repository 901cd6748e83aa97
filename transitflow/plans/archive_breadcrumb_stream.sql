-- Archive lines, once per message.
SELECT DISTINCT publish_ts::DATE AS archive_date, message_id, data AS line FROM breadcrumb_messages
