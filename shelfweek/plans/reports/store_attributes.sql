-- One country and one chain for each store of the master.
SELECT store_id, min(country) AS country, min(chain_id) AS chain_id FROM store_master GROUP BY store_id
