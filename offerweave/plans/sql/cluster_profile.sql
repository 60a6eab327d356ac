-- Size, distinct keys, names and prices, and conflict flags per cluster.
SELECT cluster_id, count(*) AS offers, count(DISTINCT key) AS keys, count(DISTINCT p_name) AS names,
       count(DISTINCT p_price) AS prices, count(DISTINCT p_name) >= 2 AS name_conflict,
       count(DISTINCT p_price) >= 2 AS price_conflict
FROM loaded_offers GROUP BY cluster_id
