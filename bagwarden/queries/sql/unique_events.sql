-- Each event once, with the name of the object of its own bucket that it is about.
SELECT DISTINCT ON (event_id) *, 'projects/_/buckets/' || bucket || '/objects/' AS object_path,
       if(starts_with(resource_name, object_path), substr(resource_name, length(object_path) + 1), NULL) AS name
FROM object_events
