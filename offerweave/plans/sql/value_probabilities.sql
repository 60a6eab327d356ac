-- Marginal probability 1/cnt of each distinct cluster value.
WITH v AS (
  SELECT DISTINCT 'p_name' AS attr, cluster_id, p_name AS value FROM loaded_offers WHERE p_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'p_price', cluster_id, p_price FROM loaded_offers WHERE p_price IS NOT NULL
)
SELECT attr, cluster_id, value, 1.0 / count(*) OVER (PARTITION BY attr, cluster_id) AS prob FROM v
