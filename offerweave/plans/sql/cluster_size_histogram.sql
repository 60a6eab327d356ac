-- Number of clusters of each size in rows.
SELECT size, count(*) AS clusters FROM (SELECT cluster_id, count(*) AS size FROM loaded_offers GROUP BY cluster_id)
GROUP BY size
