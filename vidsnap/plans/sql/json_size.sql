-- UTF-8 byte size of each capture document.
SELECT capture_id, strlen(data)::BIGINT AS bytes FROM captures
