-- The launches of each ungrouped category value, and the group that the value falls into.
SELECT column_name, value, count(*) AS launches, if(count(*) < 10, 'other', value) AS grouped
FROM clean_launches
UNPIVOT (value FOR column_name IN (rocket_family, launch_site, country))
GROUP BY column_name, value
