SELECT * REPLACE (trim(sku_name, ' ') AS sku_name) FROM raw_skus
