-- uses: delivery_states
SELECT product_id, store_id, time_id, delivery_no AS last_delivery_no, COLUMNS('_(units|amount)$')
FROM delivery_states
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY product_id, store_id, time_id)
