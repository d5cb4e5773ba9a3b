WITH RECURSIVE papers AS (
    SELECT id, 'passport' AS paper, passport_series AS number, passport_id AS detail FROM persons
    UNION ALL
    SELECT id, 'licence', license_id, lower(trim(company_name)) FROM companies
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM papers a JOIN papers b USING (paper, number, detail)
    WHERE a.id IN (SELECT id FROM customers) AND b.id IN (SELECT id FROM customers)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
), buyers AS (
    SELECT one AS customer_id, max(other) AS surviving_id FROM reached GROUP BY one
)
SELECT customer_id, surviving_id, (SELECT count(*) FROM invoices i WHERE i.customer_id = b.customer_id) AS invoices
FROM buyers b WHERE customer_id <> surviving_id
