-- uses: plan_lookup_requests, classified_lookups
WITH last_sweep AS (SELECT * FROM classified_lookups WHERE sweep_id = (SELECT max(sweep_id) FROM lookup_responses))
SELECT DISTINCT p.q, p.topic,
       (SELECT count(*) FROM last_sweep l WHERE l.q = p.q) AS attempts,
       coalesce((SELECT arg_max(outcome, request_id) FROM last_sweep l WHERE l.q = p.q), 'not_asked') AS reason,
       (SELECT max(requested_at) FROM classified_lookups l WHERE l.q = p.q AND outcome = 'ok') AS last_ok_at
FROM plan_lookup_requests p
WHERE p.q NOT IN (SELECT q FROM last_sweep WHERE outcome = 'ok' OR status = 404)
