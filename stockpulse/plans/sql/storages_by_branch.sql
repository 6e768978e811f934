-- needs:
SELECT branch, list_sort(list(DISTINCT storage_id)) AS storage_ids FROM storage_catalog GROUP BY branch
