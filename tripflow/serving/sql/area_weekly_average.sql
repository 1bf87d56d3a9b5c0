WITH counts AS (SELECT area_id, count(*) AS inside FROM area_journeys GROUP BY area_id),
spans AS (SELECT region, (max(week_start) - min(week_start)) // 7 + 1 AS span FROM journeys GROUP BY region)
SELECT area_id, valid,
       if(valid, coalesce(inside, 0), NULL) AS trips,
       if(valid, coalesce(span, 0), NULL) AS weeks,
       trips / nullif(weeks, 0) AS weekly_avg
FROM areas LEFT JOIN counts USING (area_id) LEFT JOIN spans USING (region)
