-- uses: checked_messages
SELECT *, floor(epoch(sent_at))::BIGINT - dt AS delay_seconds FROM checked_messages WHERE reason IS NULL
