SELECT decade, year, count(*) AS launches FROM clean_launches GROUP BY decade, ROLLUP (year)
