SELECT * REPLACE (trim(release_notes, ' ') AS release_notes) RENAME (_loaded_at AS loaded_at) FROM raw_releases
