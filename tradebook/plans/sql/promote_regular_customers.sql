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
), everyone AS (
    SELECT DISTINCT c.id, coalesce(b.surviving_id, c.id) AS buyer FROM customers c LEFT JOIN buyers b ON b.customer_id = c.id
), bought AS (
    SELECT buyer, count(*) AS purchases, count(DISTINCT date_trunc('month', payment_date)) AS months
    FROM invoices i JOIN everyone e ON e.id = i.customer_id
    WHERE invoice_status = 'active' AND payment_date > TIMESTAMP '2015-08-01 12:00' AND payment_date <= TIMESTAMP '2016-08-01 12:00'
    GROUP BY buyer
), retail AS (
    SELECT buyer FROM customers_in_customers_group m JOIN everyone e ON e.id = m.customer_id
    GROUP BY buyer HAVING bool_and(coalesce(group_id = 1, false))
)
SELECT buyer AS customer_id, purchases, months, CAST(2 AS BIGINT) AS group_id
FROM bought JOIN retail USING (buyer) WHERE months >= 3
