-- load_category_lookup: the lookup as it is.
SELECT product_category_name, product_category_name_english FROM product_category_translation
