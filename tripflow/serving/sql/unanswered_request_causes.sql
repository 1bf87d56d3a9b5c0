WITH weeks AS (SELECT DISTINCT region, week_number AS week, year FROM silver),
missed AS (SELECT DISTINCT * FROM stats_requests ANTI JOIN weeks USING (region, week, year)),
names AS (
    SELECT region, trim(regexp_replace(lower(strip_accents(region)), ' +', ' ', 'g'), ' ') AS folded
    FROM (SELECT region FROM weeks UNION SELECT region FROM missed)
),
known AS (SELECT region, folded, count(*) AS trips FROM silver JOIN names USING (region) GROUP BY ALL),
spellings AS (
    SELECT typed.folded, first(known.region ORDER BY typed.folded <> known.folded, trips DESC, known.region) AS usual
    FROM (SELECT DISTINCT folded FROM names) typed
    JOIN known ON abs(length(typed.folded) - length(known.folded)) <= 1
    WHERE levenshtein(typed.folded, known.folded) <= (length(typed.folded) >= 4)::INT
    GROUP BY typed.folded
),
calendar AS (
    SELECT DISTINCT year, week(make_date(year, 1, 1) + day::INT) AS week, true AS is_real
    FROM (SELECT DISTINCT year FROM missed WHERE year BETWEEN 1 AND 9999), range(366) days (day)
    WHERE year(make_date(year, 1, 1) + day::INT) = year
)
SELECT request_id, region,
       CASE WHEN region IS NULL OR week IS NULL OR year IS NULL THEN 'incomplete'
            WHEN is_real IS NULL THEN 'impossible_week'
            WHEN usual IS NULL THEN 'unknown_region'
            WHEN usual <> region THEN 'misspelt_region'
            ELSE 'no_trips' END AS cause,
       nullif(usual, region) AS suggestion
FROM missed LEFT JOIN names USING (region) LEFT JOIN spellings USING (folded) LEFT JOIN calendar USING (year, week)
