SELECT feed_id, archive_name, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM yearly_archives SEMI JOIN ($yearly_manifest) USING (feed_id, archive_name)
