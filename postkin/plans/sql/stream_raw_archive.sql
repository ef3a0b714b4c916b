SELECT message_id, shard, sent_at, arrived_at, arrived_at::DATE AS arrival_date, value FROM post_messages
