-- Every object member, at any depth, that equals the amount which the owner sees.
SELECT call_id, replace(substr(node.fullkey, 3), '"', '') AS json_path, request_id,
       node.value ->> '$' AS leaf_text
FROM (SELECT * FROM balance_calls JOIN run_requests USING (request_id) WHERE app_amount IS NOT NULL),
     LATERAL json_tree(document) AS node
WHERE node.fullkey NOT LIKE '%]' AND integer_text(leaf_text) = app_amount
