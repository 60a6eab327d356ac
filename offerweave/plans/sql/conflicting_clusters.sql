-- Clusters with two or more distinct names (prices), numbered by cluster id per attribute.
WITH v AS (
  SELECT DISTINCT 'p_name' AS attr, 'pn' AS prefix, cluster_id, p_name AS value FROM loaded_offers WHERE p_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'p_price', 'pp', cluster_id, p_price FROM loaded_offers WHERE p_price IS NOT NULL
), c AS (
  SELECT attr, prefix, cluster_id, count(*) AS cnt FROM v GROUP BY attr, prefix, cluster_id HAVING count(*) >= 2
)
SELECT attr, cluster_id, cnt, row_number() OVER (PARTITION BY attr ORDER BY cluster_id) AS varnum,
       prefix || CAST(row_number() OVER (PARTITION BY attr ORDER BY cluster_id) AS VARCHAR) AS var
FROM c
