-- landing_file_ledger
WITH files AS (
  SELECT response_id, request_id, page, file_path, body,
         CASE WHEN received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 1 ELSE 2 END AS read_in_run,
         CASE WHEN NOT regexp_full_match(file_path, 'raw/[^/]*-[0-9]{4}/route:[^/]+/Month=[0-9]{2}/[^/]+\.json') THEN 'bad_path'
              WHEN coalesce(trim(body, chr(32) || chr(9) || chr(10) || chr(13)), '') = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'unreadable'
              WHEN json_type(body) <> 'OBJECT' THEN 'unreadable' ELSE 'read' END AS status
  FROM service_responses WHERE file_path IS NOT NULL
),
later AS (SELECT request_id, page, max(doc_id) AS doc_id FROM fare_responses GROUP BY ALL)
SELECT response_id, file_path, read_in_run, status,
       CASE WHEN status = 'read' THEN CAST(coalesce(json_array_length(CASE WHEN status = 'read' THEN body END, '$.data'), 0) AS INTEGER) END AS elements,
       CASE WHEN status <> 'read' THEN doc_id END AS replaced_by_doc_id
FROM files LEFT JOIN later USING (request_id, page)
