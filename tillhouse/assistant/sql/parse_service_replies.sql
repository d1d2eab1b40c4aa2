WITH bodies AS (
    SELECT DISTINCT reply_id,
           status_code,
           CASE WHEN json_valid(reply_body) AND regexp_matches(reply_body, '^\s*\{')
                THEN reply_body END AS body
    FROM service_replies
),
fields AS (
    SELECT *,
           json_extract(body, '$.choices[0].message.content') AS answer,
           json_extract(body, '$.error.message') AS complaint
    FROM bodies
)
SELECT reply_id,
       CASE WHEN status_code IS NULL THEN 'no_reply'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(answer) = 'VARCHAR' THEN 'ok'
            ELSE 'no_content' END AS outcome,
       CASE WHEN outcome = 'ok' THEN answer ->> '$' END AS content,
       CASE WHEN json_type(complaint) = 'VARCHAR' THEN complaint ->> '$' END AS error_message
FROM fields
