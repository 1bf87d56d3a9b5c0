SELECT table_name, split_part(table_name, '.', 1) AS layer,
       (SELECT count(*) FROM raw_trips WHERE 'bronze.' || feed || '_data' = table_name) AS row_count
FROM (
    VALUES ('bronze.cell_phone_data'), ('bronze.car_navigation_data'), ('bronze.app_usage_data'),
           ('silver.trips_events'), ('gold.events_fact'), ('gold.weekly_region_stats_fact'),
           ('gold.geolocation_dim'), ('audit.ingestion_logs')
) AS tables (table_name)
