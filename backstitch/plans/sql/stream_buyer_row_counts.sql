SELECT buyer_id, count(*) AS feed_rows FROM address_feed GROUP BY buyer_id
