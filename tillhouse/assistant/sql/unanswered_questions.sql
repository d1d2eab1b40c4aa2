SELECT reply_id,
       strftime(chat_opened_at, 'session_%Y%m%d_%H%M%S') AS session_id,
       question,
       received_at,
       status_code,
       outcome AS reason,
       coalesce(error_message, reply_body) AS service_error
FROM (SELECT DISTINCT * FROM service_replies)
JOIN {{parse_service_replies}} USING (reply_id)
WHERE outcome <> 'ok' AND chat_opened_at IS NOT NULL AND question IS NOT NULL
