WITH first AS (SELECT *, count(*) OVER (PARTITION BY region, o6, d6, hour_of_day) AS n1 FROM journeys),
second AS (SELECT *, count(*) OVER (PARTITION BY region, o5, d5, hour_of_day) AS n2 FROM first WHERE n1 < 5),
third AS (SELECT *, count(*) OVER (PARTITION BY region, o5, d5) AS n3 FROM second WHERE n2 < 5),
fourth AS (SELECT *, count(*) OVER (PARTITION BY region, o5[:4], d5[:4]) AS n4 FROM third WHERE n3 < 5)
SELECT region, 1 AS level, o6 AS origin_cell, d6 AS destination_cell, hour_of_day, n1 AS trips FROM first WHERE n1 >= 5
UNION SELECT region, 2, o5, d5, hour_of_day, n2 FROM second WHERE n2 >= 5
UNION SELECT region, 3, o5, d5, NULL, n3 FROM third WHERE n3 >= 5
UNION SELECT region, 4, o5[:4], d5[:4], NULL, n4 FROM fourth WHERE n4 >= 5
