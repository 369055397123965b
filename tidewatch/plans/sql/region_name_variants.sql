-- Unmatched region texts that equal exactly one map name after NFC, trimming and lower-casing.
WITH t AS (SELECT region, count(*) AS n_readings FROM sensor_readings
           WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM region_zones) GROUP BY region),
z AS (SELECT lower(trim(nfc_normalize(region))) AS norm, min(region) AS canonical_region, count(*) AS n
      FROM region_zones GROUP BY 1)
SELECT t.region AS region_text, z.canonical_region, t.n_readings
FROM t JOIN z ON lower(trim(nfc_normalize(t.region))) = z.norm WHERE z.n = 1
