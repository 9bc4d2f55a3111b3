-- uses: seeded_descriptors, seed_mappings
WITH descriptors AS (SELECT * EXCLUDE (origin) FROM seeded_descriptors),
     descriptor_mappings AS (SELECT * EXCLUDE (origin) FROM seed_mappings)
FROM (${stream_academic_sessions})
