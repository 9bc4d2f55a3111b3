-- uses: ingest_section_associations
WITH section_associations AS (SELECT * EXCLUDE (change) FROM ingest_section_associations)
FROM (${enrollments})
