-- Every order with its person and region, which are null if the buyer is unknown.
SELECT o.*, u.user_id, u.region, u.buyer_id IS NOT NULL AS has_buyer
FROM market_orders AS o
LEFT JOIN market_users AS u ON u.buyer_id = o.buyer_id
