SELECT wanted.*, content IS NOT NULL AS available, octet_length(content) AS n_bytes
FROM ($yearly_manifest) AS wanted LEFT JOIN yearly_archives USING (feed_id, archive_name)
