-- Split records whose unit price is missing or unreadable.
-- DuckDB SQL over the tables registered as views under their own names.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM retail_records
WHERE invoice_no IS DISTINCT FROM 'InvoiceNo'
    AND (CASE
            WHEN NOT regexp_matches(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|0[xX]([0-9a-fA-F]+[.]?|[0-9a-fA-F]*[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$') THEN NULL
            WHEN regexp_matches(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?NaN$') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_matches(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-Infinity$') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_matches(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+]?Infinity$') THEN CAST('Infinity' AS DOUBLE)
            WHEN regexp_matches(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?0[xX]') THEN
                (CASE WHEN starts_with(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '-') THEN -1.0 ELSE 1.0 END)
                * CAST(TRY_CAST('0x' || regexp_extract(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0[xX]([0-9a-fA-F]*)', 1)
                                || regexp_extract(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[.]([0-9a-fA-F]*)', 1) AS UBIGINT) AS DOUBLE)
                * pow(2.0, TRY_CAST(regexp_extract(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                           - 4 * length(regexp_extract(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[.]([0-9a-fA-F]*)', 1)))
            ELSE TRY_CAST(regexp_replace(regexp_replace(unit_price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)
        END) IS NULL
