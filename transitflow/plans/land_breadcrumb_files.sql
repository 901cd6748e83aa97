-- Landed payloads read back, with their size in bytes.
SELECT DISTINCT ingest_date, file_name, strlen(content)::BIGINT AS bytes, content FROM breadcrumb_files
