SELECT f.timestamp, f.hostname, f.file_path, f.action, f.file_hash, h.webshell_name
FROM file_events f JOIN ioc_hashes h ON lower(f.file_hash) = h.file_hash
