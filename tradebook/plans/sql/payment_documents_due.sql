WITH due AS (
    SELECT d.invoice_id, sum(CAST(d.quantity AS DECIMAL(10, 0)) * e.product_price) AS v
    FROM deals d
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    GROUP BY d.invoice_id
), priced AS (
    SELECT i.id AS invoice_id, i.document_id,
           CAST(round(coalesce(due.v, 0), 2) AS DECIMAL(19, 2)) AS due_amount,
           CASE c.customers_type WHEN 'person' THEN 'cash' WHEN 'company' THEN 'bank' END AS expected_type,
           pd.document_type AS stored_type, pd.payment_amount AS stored_amount
    FROM invoices i
    LEFT JOIN due ON due.invoice_id = i.id
    LEFT JOIN customers c ON c.id = i.customer_id
    LEFT JOIN payment_documents pd ON pd.id = i.document_id
)
SELECT *, stored_amount <> due_amount AS amount_mismatch, stored_type <> expected_type AS type_mismatch
FROM priced
