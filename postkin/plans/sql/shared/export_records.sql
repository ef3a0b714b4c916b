-- The first two fields of each CSV record, unquoted, and the text without its outer white space.
SELECT record_id, fields[1] AS user_id, fields[2] AS text,
       regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS clean_text
FROM (
    SELECT record_id, list_transform(
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM csv_records
)
