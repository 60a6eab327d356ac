-- Node ids whose joined offer rows carry two or more distinct clusters.
SELECT node_id, count(DISTINCT o.cluster_id) AS clusters, count(*) AS rows
FROM loaded_offers o JOIN offer_keys k USING (key)
GROUP BY node_id HAVING count(DISTINCT o.cluster_id) >= 2
