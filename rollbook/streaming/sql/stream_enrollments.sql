-- uses: seats
SELECT enrollment_id AS sourcedId, class_id, role, begin_date::VARCHAR AS beginDate,
       end_date::VARCHAR AS endDate, last_modified_date AS dateLastModified
FROM (SELECT DISTINCT * FROM seats)
