WITH turns AS (
    SELECT strftime(chat_opened_at, 'session_%Y%m%d_%H%M%S') AS session_id,
           count(*) AS turns_added,
           max(received_at) AS answered_at,
           flatten(list(
               [{'role': 'user', 'content': question}, {'role': 'assistant', 'content': content}]
               ORDER BY received_at, reply_id
           )) AS new_messages
    FROM (SELECT DISTINCT * FROM service_replies)
    JOIN {{parse_service_replies}} USING (reply_id)
    WHERE outcome = 'ok' AND chat_opened_at IS NOT NULL AND question IS NOT NULL
    GROUP BY session_id
)
SELECT session_id,
       greatest(started_at, answered_at) AS started_at,
       coalesce(messages, []) || coalesce(new_messages, []) AS messages,
       coalesce(turns_added, 0) AS turns_added
FROM {{upsert_chat_sessions}} FULL JOIN turns USING (session_id)
