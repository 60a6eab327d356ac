-- Offers, distinct names and prices, and predicted merged rows per cluster with any value.
SELECT cluster_id, count(*) AS offers, count(DISTINCT p_name) AS names, count(DISTINCT p_price) AS prices,
       greatest(count(DISTINCT p_name), 1) * greatest(count(DISTINCT p_price), 1) AS merged_rows
FROM loaded_offers GROUP BY cluster_id
HAVING count(p_name) + count(p_price) > 0
