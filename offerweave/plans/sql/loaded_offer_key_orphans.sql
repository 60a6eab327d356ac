-- Keys of offer rows missing from the key table, with their row counts.
SELECT key, count(*) AS rows FROM loaded_offers WHERE key NOT IN (SELECT key FROM offer_keys) GROUP BY key
