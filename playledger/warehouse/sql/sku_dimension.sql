-- uses: clean_skus, clean_titles
SELECT sku_id, title_id, title_name, sku_name, sku_category, price_usd::DECIMAL(12, 2) AS price_usd, is_active,
       first_available_date, replace(sku_id, 'SKU', 'SK-') AS legacy_sku_id
FROM clean_skus LEFT JOIN clean_titles USING (title_id)
