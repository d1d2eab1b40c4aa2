SELECT session_id, started_at, messages
FROM chat_saves
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY started_at DESC,
             len(messages) DESC,
             -- The leading mark puts a null below every text.
             [[coalesce('+' || m.role, ''), coalesce('+' || m.content, '')] FOR m IN messages] DESC
) = 1
