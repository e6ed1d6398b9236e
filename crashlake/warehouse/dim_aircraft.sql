-- uses: crashes
SELECT DISTINCT type AS full_type, aircraft_maker, aircraft_maker AS model_prefix FROM crashes WHERE type IS NOT NULL
