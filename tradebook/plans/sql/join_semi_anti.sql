WITH requests AS (
    SELECT DISTINCT ON (request_seq) * FROM registration_requests ORDER BY request_seq
)
SELECT r.request_seq,
       EXISTS (SELECT 1 FROM persons p
               WHERE p.passport_series = r.person.passport_series AND p.passport_id = r.person.passport_id) AS known
FROM requests r WHERE r.kind = 'person'
