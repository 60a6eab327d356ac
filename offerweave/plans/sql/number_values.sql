-- Distinct cluster values numbered 1..N per attribute by (cluster_id, value).
WITH v AS (
  SELECT DISTINCT 'p_name' AS attr, cluster_id, p_name AS value FROM loaded_offers WHERE p_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'p_price', cluster_id, p_price FROM loaded_offers WHERE p_price IS NOT NULL
)
SELECT attr, cluster_id, value, row_number() OVER (PARTITION BY attr ORDER BY cluster_id, value) AS value_key FROM v
