"""Topic analyses that need no Avro decoding, written as DuckDB SQL."""

_SCHEMA_ID = """
CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
     THEN CAST(CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648
                    THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296
                    ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END AS INTEGER)
END"""

SCHEMA_ID_USAGE = f"""
WITH m AS (SELECT {_SCHEMA_ID} AS schema_id FROM tick_messages),
c AS (SELECT schema_id, count(*) AS messages FROM m GROUP BY 1)
SELECT c.schema_id, w.subject, w.version, c.messages
FROM c LEFT JOIN wire_schemas w ON c.schema_id = w.schema_id
"""

PARTITION_OFFSET_SUMMARY = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing,
       timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values
FROM tick_messages GROUP BY 1, 2
"""

REPLAYED_MESSAGES = """
SELECT topic, "partition", key, value, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM tick_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
"""
