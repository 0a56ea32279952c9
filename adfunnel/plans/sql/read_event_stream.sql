SELECT partition, "offset", "timestamp", value FROM tracking_messages
