SELECT table_name, status AS last_event,
       coalesce(replace(strftime(execution_end, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None')
           AS last_execution_on,
       json_object('last_event', status, 'table', table_name, 'last_execution_on', last_execution_on)::TEXT
           AS document
FROM steps
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY execution_start DESC, log_id DESC) = 1
