SELECT f.* FROM file_events f
WHERE f.action = 'create' AND (f.file_name LIKE '%spinstall%.aspx' OR f.file_name = 'xxx.aspx'
  OR f.file_hash IN (SELECT file_hash FROM ioc_hashes))
