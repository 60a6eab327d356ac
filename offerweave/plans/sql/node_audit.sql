-- Node ids on more than one joined offer row with a cluster id, ranked by that count.
SELECT node_id, count(o.cluster_id) AS count_cluster,
       row_number() OVER (ORDER BY count(o.cluster_id) DESC, node_id) AS rank
FROM loaded_offers o JOIN offer_keys k USING (key)
GROUP BY node_id HAVING count(o.cluster_id) > 1
