SELECT message_id, topic, msg_key, msg_value, received_at, reason
FROM (${classified_messages})
WHERE reason IS NOT NULL
