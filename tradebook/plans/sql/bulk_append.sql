WITH requests AS (
    SELECT DISTINCT ON (request_seq) * FROM registration_requests ORDER BY request_seq
), batch AS (
    SELECT (SELECT coalesce(max(id), 0) FROM customers) + row_number() OVER (ORDER BY r.request_seq) AS id, r.person.last_name AS last_name, r.person.first_name AS first_name, coalesce(r.person.patronymic, 'unspecified') AS patronymic, r.person.date_of_birth AS date_of_birth, r.person.passport_series AS passport_series, r.person.passport_id AS passport_id, r.person.home_address AS home_address, r.person.phone_number AS phone_number
    FROM requests r WHERE r.kind = 'person'
), holders AS (
    SELECT passport_series, passport_id, count(*) AS n FROM (
        SELECT passport_series, passport_id FROM persons WHERE edited IS NULL
        UNION ALL SELECT passport_series, passport_id FROM batch
    ) WHERE passport_series IS NOT NULL AND passport_id IS NOT NULL
    GROUP BY passport_series, passport_id
), checked AS (
    SELECT b.*, h.n AS holders FROM batch b
    LEFT JOIN holders h ON h.passport_series = b.passport_series AND h.passport_id = b.passport_id
), flagged AS (
    SELECT *, (coalesce(id IS NULL, false) OR coalesce(last_name IS NULL, false) OR coalesce(first_name IS NULL, false) OR coalesce(patronymic IS NULL, false) OR coalesce(date_of_birth IS NULL, false) OR coalesce(passport_series IS NULL, false) OR coalesce(passport_id IS NULL, false) OR coalesce(home_address IS NULL, false) OR coalesce(phone_number IS NULL, false) OR coalesce(length(last_name) > 30, false) OR coalesce(length(first_name) > 30, false) OR coalesce(length(patronymic) > 30, false) OR coalesce(length(passport_series) > 5, false) OR coalesce(length(passport_id) > 6, false) OR coalesce(length(home_address) > 60, false) OR coalesce(length(phone_number) > 16, false) OR coalesce(NOT regexp_full_match(passport_series, '[0-9]{2} [0-9]{2}'), false) OR coalesce(NOT regexp_full_match(passport_id, '[0-9]{6}'), false) OR coalesce(NOT regexp_full_match(phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}'), false)) OR coalesce(holders > 1, false) AS bad
    FROM checked
)
SELECT count(*) AS batch_rows, count(*) FILTER (WHERE bad) AS bad_rows,
       count(*) FILTER (WHERE bad) = 0 AS accepted,
       (SELECT count(*) FROM persons) + CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(*) ELSE 0 END AS rows_after
FROM flagged
