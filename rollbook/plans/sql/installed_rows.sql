-- uses: seeded_descriptors, seed_mappings
WITH descriptors AS (SELECT * EXCLUDE (origin) FROM seeded_descriptors),
     descriptor_mappings AS (SELECT * EXCLUDE (origin) FROM seed_mappings),
     loaded_sessions AS (${ingest_sessions})
FROM (
    WITH school_sessions AS (SELECT * EXCLUDE (change) FROM loaded_sessions)
    FROM (${collection_ids})
)
