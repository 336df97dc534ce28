-- uses: printable_snapshot
SELECT * EXCLUDE (last_pr_id, last_order_id) FROM printable_snapshot WHERE as_of >= DATE '2024-05-06'
