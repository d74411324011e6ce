-- responses that yield no profile, with the reason
WITH @decoded_responses@
SELECT request_id, player_id, requested_at, http_status, status AS reason FROM decoded WHERE status <> 'ok'
