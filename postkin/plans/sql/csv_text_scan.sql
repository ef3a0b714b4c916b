SELECT record_id, user_id, text,
       CASE WHEN text IS NULL THEN 'no_text'
            WHEN clean_text = '' THEN 'blank_text'
            WHEN user_id IS NULL THEN 'no_author'
            ELSE 'ok' END AS status
FROM export_records
