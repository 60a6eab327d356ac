-- Node ids that are urls in angle brackets, with joined offer rows.
SELECT node_id, count(*) AS offers
FROM loaded_offers o JOIN offer_keys k USING (key)
WHERE starts_with(node_id, '<http://') OR starts_with(node_id, '<https://')
GROUP BY node_id
