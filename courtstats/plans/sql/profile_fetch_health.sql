-- outcomes of the profile lookups per request run
WITH @decoded_responses@
SELECT CAST(requested_at AS DATE) AS run_date, count(*) AS requests,
  count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'http_error') AS http_error,
  count(*) FILTER (WHERE status = 'bad_json') AS bad_json, count(*) FILTER (WHERE status = 'no_result_set') AS no_result_set,
  count(*) FILTER (WHERE status = 'empty_result') AS empty_result,
  count(DISTINCT player_id) AS players, count(DISTINCT player_id) FILTER (WHERE status = 'ok') AS players_ok
FROM decoded GROUP BY ALL
