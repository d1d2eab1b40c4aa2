SELECT session_id, place::INTEGER AS message_no, messages[:place] AS history
FROM (SELECT *, generate_subscripts(messages, 1) AS place FROM {{upsert_chat_sessions}})
WHERE messages[place].role = 'user'
