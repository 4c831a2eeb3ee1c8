SELECT table_name, ordinal_position::INT AS column_position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN ('accounts', 'invoices', 'invoice_items')
