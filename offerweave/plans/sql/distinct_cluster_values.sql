-- Distinct non-null names and prices per cluster.
SELECT DISTINCT 'p_name' AS attr, cluster_id, p_name AS value FROM loaded_offers WHERE p_name IS NOT NULL
UNION ALL
SELECT DISTINCT 'p_price' AS attr, cluster_id, p_price AS value FROM loaded_offers WHERE p_price IS NOT NULL
