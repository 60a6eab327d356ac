-- Offer row values (all eighteen columns, null equal to null) occurring twice or more.
SELECT key, cluster_id, p_name, p_price, count(*) AS copies FROM loaded_offers
GROUP BY key, cluster_id, prop, p_name, p_price, p_offers, p_pricecurrency, p_image, p_description,
         p_availability, p_url, p_ratingvalue, p_sku, p_reviewcount, p_aggregaterating, p_brand,
         p_productid, p_manufacturer
HAVING count(*) >= 2
