WITH files AS (
    SELECT string_split(file_path, '/')[:-2] AS folders,
           if(starts_with(folders[1], 'date='), folders[1][6:], NULL) AS folder_date,
           if(starts_with(folders[2], 'store_id='), folders[2][10:], NULL) AS store_id,
           strlen(content) AS bytes
    FROM order_files)
SELECT CASE grouping(folder_date, store_id) WHEN 0 THEN 'STORE' WHEN 1 THEN 'DAY' ELSE 'ALL' END AS grain,
       folder_date, store_id, count(*) AS file_count, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM files
GROUP BY ROLLUP (folder_date, store_id)
