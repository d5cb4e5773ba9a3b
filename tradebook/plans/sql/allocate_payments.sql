WITH worth AS (
    SELECT l.invoice_id, sum(CAST(l.quantity AS DECIMAL(10, 0)) * e.product_price) AS v
    FROM deals l JOIN products_in_price_lists e ON e.id = l.product_in_price_id GROUP BY l.invoice_id
), payments AS (
    SELECT id AS document_id, greatest(CAST(payment_amount AS DECIMAL(19, 2)), 0) AS amount FROM payment_documents WHERE payment_date IS NOT NULL
), covered AS (
    SELECT p.document_id, p.amount, i.id AS invoice_id, i.issue_date, greatest(CAST(round(coalesce(w.v, 0), 2) AS DECIMAL(19, 2)), 0) AS due
    FROM payments p JOIN invoices i ON i.document_id = p.document_id AND i.invoice_status = 'active' LEFT JOIN worth w ON w.invoice_id = i.id
), placed AS (
    SELECT *, sum(due) OVER (PARTITION BY document_id ORDER BY issue_date, invoice_id ROWS UNBOUNDED PRECEDING) - due AS earlier FROM covered
), spread AS (
    SELECT document_id, invoice_id, due, least(due, greatest(amount - earlier, 0)) AS paid FROM placed
), spent AS (
    SELECT p.document_id, p.amount, count(s.invoice_id) AS invoices, coalesce(sum(s.paid), 0) AS paid FROM payments p LEFT JOIN spread s USING (document_id) GROUP BY ALL
)
SELECT document_id, invoice_id, CAST(due AS DECIMAL(19, 2)) AS due_amount, CAST(paid AS DECIMAL(19, 2)) AS paid_amount, CAST(due - paid AS DECIMAL(19, 2)) AS owed FROM spread
UNION ALL
SELECT document_id, NULL, 0, CAST(amount - paid AS DECIMAL(19, 2)), 0 FROM spent WHERE invoices = 0 OR amount > paid
