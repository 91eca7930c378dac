SELECT min(source_ordinal) AS first_ordinal, count(*) AS copies, buyer_id
FROM address_feed
GROUP BY buyer_id, street, city, postcode, buyer_phone, order_ref, order_date
HAVING count(*) >= 2
