-- uses: transaction_facts
WITH matched AS (
    SELECT *, coalesce((SELECT sku_id FROM raw_skus s WHERE s.sku_id = t.sku_id),
                       (SELECT min(sku_id) FROM raw_skus s WHERE replace(s.sku_id, 'SKU', 'SK-') = t.sku_id)) AS item
    FROM transaction_facts t
)
SELECT m.title_id,
       if(transaction_type = 'premium_purchase', 'premium_base', coalesce(sku_category, 'other')) AS purchase_category,
       CASE WHEN m.sku_id IS NULL THEN 'none' WHEN item IS NULL THEN 'unknown'
            WHEN item = m.sku_id THEN 'current' ELSE 'legacy' END AS match_kind,
       count(*) AS transactions, sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue_usd
FROM matched m LEFT JOIN raw_skus s ON s.sku_id = item
GROUP BY ALL
