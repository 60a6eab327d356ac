-- Offer rows with the url and node id of their key.
SELECT o.key, k.url, k.node_id, o.cluster_id, o.p_name, o.p_price
FROM loaded_offers o JOIN offer_keys k USING (key)
