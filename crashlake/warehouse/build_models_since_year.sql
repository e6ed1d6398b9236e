-- uses: fact_crashes
SELECT * FROM fact_crashes WHERE year >= 2008
