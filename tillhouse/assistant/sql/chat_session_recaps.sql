SELECT session_id,
       started_at,
       (len(messages) // 2)::INTEGER AS questions_asked,
       asked[greatest(len(asked) - 4, 1):] AS last_questions
FROM (
    SELECT *, [m.content FOR m IN messages IF m.role = 'user'] AS asked
    FROM {{upsert_chat_sessions}}
)
