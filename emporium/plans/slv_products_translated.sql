-- slv_products_translated: each bronze product with the lookup's English
-- category, else the original name, else 'unknown'.
SELECT p.product_id, p.product_category_name AS product_category_portuguese,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category,
       p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM brz_products p
LEFT JOIN product_category_translation t ON t.product_category_name = p.product_category_name
