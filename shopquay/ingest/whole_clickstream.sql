-- What a snapshot of the clickstream holds, in a folder or in a catalog table.
SELECT id, event_time, user_id, event_type, page_url, referrer, device, browser, ip, product_id
FROM clickstream
