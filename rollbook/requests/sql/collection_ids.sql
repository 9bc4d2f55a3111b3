-- uses: entity_ids, subset_views
SELECT entity AS collection, sourcedId, dateLastModified FROM entity_ids
UNION ALL
SELECT collection, sourcedId, dateLastModified FROM subset_views
