SELECT log_id, table_name, source_file, execution_start, execution_end, status, records_inserted,
       error_message, micros AS execution_time_us
FROM steps
