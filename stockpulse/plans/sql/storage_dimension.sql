-- needs:
SELECT s.storage_id, s.branch_id, s.branch, COALESCE(b.state, 'UNKNOWN') AS state
FROM storage_catalog s LEFT JOIN branch_states b ON b.branch = s.branch
