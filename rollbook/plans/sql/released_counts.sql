-- uses: seeded_descriptors, seed_mappings, ingest_section_associations
WITH descriptors AS (SELECT * EXCLUDE (origin) FROM seeded_descriptors),
     descriptor_mappings AS (SELECT * EXCLUDE (origin) FROM seed_mappings),
     section_associations AS (SELECT * EXCLUDE (change) FROM ingest_section_associations),
     loaded_sessions AS (${ingest_sessions})
FROM (
    WITH school_sessions AS (SELECT * EXCLUDE (change) FROM loaded_sessions)
    FROM (${refresh_full})
)
