WITH gone AS (
    SELECT id FROM customers WHERE customers_type IS NULL OR customers_type NOT IN ('person', 'company')
), gone_invoices AS (
    SELECT id FROM invoices WHERE customer_id IN (SELECT id FROM gone)
)
SELECT 'customers' AS table_name, count(*) AS rows_removed FROM customers
    WHERE customers_type IS NULL OR customers_type NOT IN ('person', 'company')
UNION ALL SELECT 'persons', count(*) FROM persons WHERE id IN (SELECT id FROM gone)
UNION ALL SELECT 'companies', count(*) FROM companies WHERE id IN (SELECT id FROM gone)
UNION ALL SELECT 'customers_in_customers_group', count(*) FROM customers_in_customers_group
    WHERE customer_id IN (SELECT id FROM gone)
UNION ALL SELECT 'invoices', count(*) FROM invoices WHERE customer_id IN (SELECT id FROM gone)
UNION ALL SELECT 'deals', count(*) FROM deals WHERE invoice_id IN (SELECT id FROM gone_invoices)
