-- Uncertain name and price rows per cluster, written for DuckDB over the loaded_offers view.
WITH names AS (
  SELECT DISTINCT cluster_id, p_name AS v FROM loaded_offers WHERE p_name IS NOT NULL
), prices AS (
  SELECT DISTINCT cluster_id, p_price AS v FROM loaded_offers WHERE p_price IS NOT NULL
), name_cnt AS (
  SELECT cluster_id, count(*) AS cnt FROM names GROUP BY cluster_id
), price_cnt AS (
  SELECT cluster_id, count(*) AS cnt FROM prices GROUP BY cluster_id
), name_vars AS (
  SELECT cluster_id, 'pn' || CAST(row_number() OVER (ORDER BY cluster_id) AS VARCHAR) AS var
  FROM name_cnt WHERE cnt > 1
), price_vars AS (
  SELECT cluster_id, 'pp' || CAST(row_number() OVER (ORDER BY cluster_id) AS VARCHAR) AS var
  FROM price_cnt WHERE cnt > 1
), name_alts AS (
  SELECT n.cluster_id, n.v AS p_name,
         CASE WHEN nv.var IS NULL THEN NULL
              ELSE nv.var || '=' || CAST(row_number() OVER (PARTITION BY n.cluster_id ORDER BY n.v) AS VARCHAR) END AS s
  FROM names n LEFT JOIN name_vars nv USING (cluster_id)
), price_alts AS (
  SELECT p.cluster_id, p.v AS p_price,
         CASE WHEN pv.var IS NULL THEN NULL
              ELSE pv.var || '=' || CAST(row_number() OVER (PARTITION BY p.cluster_id ORDER BY p.v) AS VARCHAR) END AS s
  FROM prices p LEFT JOIN price_vars pv USING (cluster_id)
)
SELECT COALESCE(a.cluster_id, b.cluster_id) AS cluster_id, a.p_name, b.p_price,
       CASE WHEN a.s IS NULL AND b.s IS NULL THEN '1'
            WHEN a.s IS NULL THEN b.s
            WHEN b.s IS NULL THEN a.s
            ELSE a.s || '&' || b.s END AS sentence
FROM name_alts a FULL OUTER JOIN price_alts b ON a.cluster_id = b.cluster_id
