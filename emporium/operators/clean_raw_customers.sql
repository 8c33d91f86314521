-- clean_raw_customers: the raw table with missing tokens nulled, whitespace stripped,
-- exact duplicates dropped and the typed columns parsed leniently.
SELECT
    customer_id,
    customer_unique_id,
    customer_zip_code_prefix,
    customer_city,
    customer_state
FROM (
    SELECT DISTINCT
        trim(CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_id END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_id,
        trim(CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_unique_id END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_unique_id,
        CASE WHEN regexp_full_match(trim(CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_zip_code_prefix END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[0-9]+') THEN try_cast(trim(CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_zip_code_prefix END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS BIGINT) END AS customer_zip_code_prefix,
        trim(CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_city END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_city,
        trim(CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_state END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS customer_state
    FROM raw_customers
) AS deduplicated
