-- uses: checked_messages
SELECT topic, coalesce(reason, 'stored') AS fate, count(*) AS messages FROM checked_messages GROUP BY ALL
