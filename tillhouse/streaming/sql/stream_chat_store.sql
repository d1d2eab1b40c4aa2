SELECT *, (SELECT count(*) FROM chat_saves s WHERE s.session_id = c.session_id) AS saves_seen
FROM {{upsert_chat_sessions}} c
