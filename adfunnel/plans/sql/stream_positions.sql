SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("timestamp") AS last_timestamp FROM tracking_messages GROUP BY partition
