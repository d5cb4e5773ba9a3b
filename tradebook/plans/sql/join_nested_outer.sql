SELECT d.id AS deal_id, e.id AS attached_deal_id
FROM deals d
LEFT JOIN (invoices i JOIN deals e ON e.invoice_id = i.id)
       ON i.id = d.invoice_id AND i.invoice_status = 'cancelled'
