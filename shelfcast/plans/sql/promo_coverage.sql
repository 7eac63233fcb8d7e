-- Each campaign with every product that it covers.
SELECT p.*, m.sku_id
FROM promotions p JOIN sku_master m
  ON CASE target_type WHEN 'All' THEN true WHEN 'Category' THEN target_value = m.category
          WHEN 'Brand' THEN target_value = m.brand WHEN 'SKU' THEN target_value = m.sku_id END
