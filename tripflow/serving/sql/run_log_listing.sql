SELECT (row_number() OVER (ORDER BY execution_start, log_id))::INT AS position, log_id, table_name,
       source_file, execution_start, execution_end, status, records_inserted, error_message
FROM steps
QUALIFY position <= 5
