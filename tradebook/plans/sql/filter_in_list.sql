SELECT id, packaging FROM products WHERE packaging IN ('large', 'small')
