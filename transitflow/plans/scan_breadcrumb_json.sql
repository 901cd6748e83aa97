-- One typed record per element of every landed payload that is a JSON array.
SELECT ingest_date, file_name, position::INTEGER AS position, CASE WHEN try(json_type(data, '$.EVENT_NO_TRIP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_TRIP')::BIGINT END AS EVENT_NO_TRIP, CASE WHEN try(json_type(data, '$.EVENT_NO_STOP')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.EVENT_NO_STOP')::BIGINT END AS EVENT_NO_STOP, CASE WHEN try(json_type(data, '$.OPD_DATE')) = 'VARCHAR' THEN data ->> '$.OPD_DATE' END AS OPD_DATE, CASE WHEN try(json_type(data, '$.VEHICLE_ID')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.VEHICLE_ID')::BIGINT END AS VEHICLE_ID, CASE WHEN try(json_type(data, '$.METERS')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.METERS')::BIGINT END AS METERS, CASE WHEN try(json_type(data, '$.ACT_TIME')) IN ('BIGINT', 'UBIGINT') THEN (data ->> '$.ACT_TIME')::BIGINT END AS ACT_TIME, CASE WHEN try(json_type(data, '$.GPS_LONGITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LONGITUDE')::DOUBLE END AS GPS_LONGITUDE, CASE WHEN try(json_type(data, '$.GPS_LATITUDE')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_LATITUDE')::DOUBLE END AS GPS_LATITUDE, CASE WHEN try(json_type(data, '$.GPS_HDOP')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_HDOP')::DOUBLE END AS GPS_HDOP, CASE WHEN try(json_type(data, '$.GPS_SATELLITES')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (data ->> '$.GPS_SATELLITES')::DOUBLE END AS GPS_SATELLITES
FROM (
  SELECT ingest_date, file_name, position, json_extract(content, '$[' || position || ']') AS data
  FROM (
    SELECT ingest_date, file_name, content, unnest(range(json_array_length(content)::BIGINT)) AS position
    FROM breadcrumb_files
    WHERE json_valid(content) AND try(json_type(content)) = 'ARRAY'))
