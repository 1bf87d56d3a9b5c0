SELECT region, country, weekly_avg, bounding_box
FROM region_weeks
WHERE region = 'Velmorrath' AND week_number = 21 AND year = 2024
