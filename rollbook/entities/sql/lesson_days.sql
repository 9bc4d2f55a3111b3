-- uses: mapped_codes
SELECT c.*, m.code_value
FROM calendar_dates c
JOIN mapped_codes m ON m.descriptor_id = c.event_descriptor_id
WHERE m.target = 'uri://roster/Calendar' AND m.value = 'TRUE'
