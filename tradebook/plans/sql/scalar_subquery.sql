WITH requests AS (
    SELECT DISTINCT ON (request_seq) * FROM registration_requests ORDER BY request_seq
), matched AS (
    SELECT r.request_seq,
           (SELECT count(*) FROM companies c
            WHERE c.company_name = r.company.company_name AND c.license_id = r.company.license_id) AS matches,
           (SELECT min(c.id) FROM companies c
            WHERE c.company_name = r.company.company_name AND c.license_id = r.company.license_id) AS only_id
    FROM requests r WHERE r.kind = 'company'
)
SELECT request_seq, matches, CASE WHEN matches = 1 THEN only_id END AS customer_id FROM matched
