SELECT customer_id, segment FROM ${standard_segments}
