SELECT user_id, session_start, session_end, events FROM event_sessions
