SELECT session_id, started_at, (len(messages) // 2)::INTEGER AS questions_asked, messages
FROM {{upsert_chat_sessions}}
ORDER BY started_at DESC, session_id
LIMIT 1
