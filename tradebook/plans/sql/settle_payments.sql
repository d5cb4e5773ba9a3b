WITH RECURSIVE candidates AS (
    SELECT i.id AS invoice_id, i.document_id, i.issue_date, pd.payment_date AS doc_paid
    FROM invoices i
    JOIN payment_documents pd ON pd.id = i.document_id
    WHERE i.invoice_status = 'active' AND i.payment_date IS NULL AND pd.payment_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM deals d WHERE d.invoice_id = i.id)
), demands AS (
    SELECT c.invoice_id, c.issue_date, e.product_id, sum(d.quantity) AS demand
    FROM candidates c
    JOIN deals d ON d.invoice_id = c.invoice_id
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    JOIN (SELECT DISTINCT id FROM products) p ON p.id = e.product_id
    GROUP BY c.invoice_id, c.issue_date, e.product_id
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY issue_date, invoice_id) AS rn FROM demands
), walk AS (
    -- One demand at a time per product, from its stock: taken when it fits what remains.
    SELECT o.product_id, o.rn, o.invoice_id, o.demand, o.demand <= s.storage_quantity AS taken,
           CASE WHEN o.demand <= s.storage_quantity THEN s.storage_quantity - o.demand ELSE s.storage_quantity END AS remaining
    FROM ordered o
    JOIN products s ON s.id = o.product_id
    WHERE o.rn = 1
    UNION ALL
    SELECT o.product_id, o.rn, o.invoice_id, o.demand, o.demand <= w.remaining,
           CASE WHEN o.demand <= w.remaining THEN w.remaining - o.demand ELSE w.remaining END
    FROM walk w
    JOIN ordered o ON o.product_id = w.product_id AND o.rn = w.rn + 1
), short AS (
    SELECT DISTINCT invoice_id FROM walk WHERE NOT taken
), doomed_documents AS (
    SELECT DISTINCT c.document_id FROM candidates c JOIN short s ON s.invoice_id = c.invoice_id
), deleted AS (
    SELECT DISTINCT id AS invoice_id FROM invoices WHERE document_id IN (SELECT document_id FROM doomed_documents)
)
SELECT c.invoice_id, 'settled' AS outcome, c.doc_paid AS payment_date
FROM candidates c
WHERE c.invoice_id NOT IN (SELECT invoice_id FROM deleted)
UNION ALL
SELECT invoice_id, 'deleted' AS outcome, CAST(NULL AS TIMESTAMP) AS payment_date FROM deleted
