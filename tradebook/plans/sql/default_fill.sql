WITH requests AS (
    SELECT DISTINCT ON (request_seq) * FROM registration_requests ORDER BY request_seq
)
SELECT r.request_seq, r.person.last_name AS last_name, r.person.first_name AS first_name, coalesce(r.person.patronymic, 'unspecified') AS patronymic, r.person.date_of_birth AS date_of_birth, r.person.passport_series AS passport_series, r.person.passport_id AS passport_id, r.person.home_address AS home_address, r.person.phone_number AS phone_number, CAST(NULL AS TIMESTAMP) AS edited
FROM requests r WHERE r.kind = 'person'
