-- uses: delivery_sums, store_identity_clusters
SELECT product_id, coalesce(canonical_id, store_id) AS store_id, time_id, sum(COLUMNS('_(units|amount)$'))
FROM delivery_sums
LEFT JOIN store_identity_clusters USING (store_id)
WHERE delivery_no = 0
GROUP BY ALL
