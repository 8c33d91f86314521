-- clean_raw_products: the raw table with missing tokens nulled, whitespace stripped,
-- exact duplicates dropped and the typed columns parsed leniently.
SELECT
    product_id,
    product_category_name,
    CASE WHEN regexp_full_match(product_name_lenght, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_name_lenght AS DOUBLE) END AS product_name_lenght,
    CASE WHEN regexp_full_match(product_description_lenght, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_description_lenght AS DOUBLE) END AS product_description_lenght,
    CASE WHEN regexp_full_match(product_photos_qty, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_photos_qty AS DOUBLE) END AS product_photos_qty,
    CASE WHEN regexp_full_match(product_weight_g, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_weight_g AS DOUBLE) END AS product_weight_g,
    CASE WHEN regexp_full_match(product_length_cm, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_length_cm AS DOUBLE) END AS product_length_cm,
    CASE WHEN regexp_full_match(product_height_cm, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_height_cm AS DOUBLE) END AS product_height_cm,
    CASE WHEN regexp_full_match(product_width_cm, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(product_width_cm AS DOUBLE) END AS product_width_cm
FROM (
    SELECT DISTINCT
        trim(CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_id END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_id,
        trim(CASE WHEN product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_category_name END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_category_name,
        trim(CASE WHEN product_name_lenght IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_name_lenght END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_name_lenght,
        trim(CASE WHEN product_description_lenght IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_description_lenght END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_description_lenght,
        trim(CASE WHEN product_photos_qty IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_photos_qty END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_photos_qty,
        trim(CASE WHEN product_weight_g IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_weight_g END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_weight_g,
        trim(CASE WHEN product_length_cm IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_length_cm END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_length_cm,
        trim(CASE WHEN product_height_cm IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_height_cm END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_height_cm,
        trim(CASE WHEN product_width_cm IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_width_cm END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS product_width_cm
    FROM raw_products
) AS deduplicated
