-- The request log after the feed has been merged into it.
SELECT unique_key, created_date, closed_date, agency, complaint_type, 'kept' AS origin
FROM service_requests ANTI JOIN newest_messages USING (unique_key)
UNION ALL
SELECT unique_key, created_date, closed_date, agency, complaint_type,
       if(unique_key IN (SELECT unique_key FROM service_requests), 'updated', 'inserted')
FROM newest_messages
