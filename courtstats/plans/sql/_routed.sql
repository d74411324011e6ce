routed_all AS (
  SELECT event_id, event_time, received_at, detail.requestParameters.bucketName AS bucket,
    detail.requestParameters.key AS key,
    CASE WHEN starts_with(detail.requestParameters.key, 'raw_stats/') THEN 'stats'
         WHEN starts_with(detail.requestParameters.key, 'raw_metadata/') THEN 'profiles' END AS dataset
  FROM object_events
  WHERE source = 'aws.s3' AND detail_type = 'AWS API Call via CloudTrail'
    AND detail.eventSource = 's3.amazonaws.com' AND detail.eventName = 'PutObject'
    AND detail.requestParameters.bucketName = 'hoopdata-raw-7c1e'
),
routed AS (SELECT * FROM routed_all WHERE dataset IS NOT NULL)
