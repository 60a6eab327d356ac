-- The 100 largest clusters by rows, ties by cluster id.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, cluster_id) AS rank, cluster_id, count(*) AS offers
  FROM loaded_offers GROUP BY cluster_id
) WHERE rank <= 100
