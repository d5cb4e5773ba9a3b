WITH requests AS (
    SELECT DISTINCT ON (request_seq) * FROM registration_requests ORDER BY request_seq
), screened AS (
    SELECT r.request_seq, r.kind,
           CASE
               WHEN (CASE WHEN r.kind = 'person' THEN (coalesce(r.person.last_name IS NULL, false) OR coalesce(r.person.first_name IS NULL, false) OR coalesce(r.person.patronymic IS NULL, false) OR coalesce(r.person.date_of_birth IS NULL, false) OR coalesce(r.person.passport_series IS NULL, false) OR coalesce(r.person.passport_id IS NULL, false) OR coalesce(r.person.home_address IS NULL, false) OR coalesce(r.person.phone_number IS NULL, false)) WHEN r.kind = 'company' THEN (coalesce(r.company.company_name IS NULL, false) OR coalesce(r.company.company_address IS NULL, false) OR coalesce(r.company.phone_number IS NULL, false) OR coalesce(r.company.license_id IS NULL, false) OR coalesce(r.company.bank_details IS NULL, false) OR coalesce(r.company.category IS NULL, false)) ELSE true END)
                   THEN 'missing_field'
               WHEN (CASE WHEN r.kind = 'person' THEN (coalesce(regexp_full_match(replace(r.person.passport_series, ' ', ''), '0+'), false) OR coalesce(regexp_full_match(r.person.passport_id, '0+'), false)) ELSE (coalesce((CASE WHEN regexp_full_match(trim(r.company.license_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.company.license_id, ' ') AS DECIMAL(20, 0)) END) <= 0, false)) END) THEN 'not_positive'
               WHEN (CASE WHEN r.kind = 'person' THEN (coalesce(NOT regexp_full_match(r.person.passport_series, '[0-9]{2} [0-9]{2}'), false) OR coalesce(NOT regexp_full_match(r.person.passport_id, '[0-9]{6}'), false) OR coalesce(NOT regexp_full_match(r.person.phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}'), false)) ELSE (coalesce(NOT regexp_full_match(r.company.phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}'), false) OR coalesce((CASE WHEN regexp_full_match(trim(r.company.license_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.company.license_id, ' ') AS DECIMAL(20, 0)) END) IS NULL, false)) END) THEN 'bad_format'
               WHEN (CASE WHEN r.kind = 'person' THEN (coalesce(length(r.person.last_name) > 30, false) OR coalesce(length(r.person.first_name) > 30, false) OR coalesce(length(r.person.patronymic) > 30, false) OR coalesce(length(r.person.passport_series) > 5, false) OR coalesce(length(r.person.passport_id) > 6, false) OR coalesce(length(r.person.home_address) > 60, false) OR coalesce(length(r.person.phone_number) > 16, false)) ELSE (coalesce(length(r.company.company_name) > 40, false) OR coalesce(length(r.company.company_address) > 40, false) OR coalesce(length(r.company.phone_number) > 16, false) OR coalesce(length(r.company.license_id) > 20, false) OR coalesce(length(r.company.bank_details) > 40, false) OR coalesce(length(r.company.category) > 30, false)) END) THEN 'too_long'
           END AS reason
    FROM requests r
), accepted AS (
    SELECT r.* FROM requests r JOIN screened s USING (request_seq) WHERE s.reason IS NULL
)
SELECT request_seq, (SELECT coalesce(max(id), 0) FROM customers) + row_number() OVER (ORDER BY request_seq) AS new_id FROM accepted
