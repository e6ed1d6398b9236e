-- uses: crashes
SELECT DISTINCT country, operator FROM crashes WHERE operator IS NOT NULL
