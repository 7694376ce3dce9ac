-- Fingerprint of source and listing id for each valid arrival (one row per seq).
WITH items AS (SELECT DISTINCT ON (seq) * FROM listing_items ORDER BY seq),
checked AS (
  SELECT *,
    (listing_id IS NULL OR source IS NULL OR url IS NULL OR make IS NULL OR model IS NULL
     OR (cylinder_capacity IS NOT NULL AND cylinder_capacity NOT BETWEEN 1 AND 8000)
     OR (year IS NOT NULL AND year NOT BETWEEN 1970 AND 2025)
     OR (mileage_km IS NOT NULL AND mileage_km NOT BETWEEN 0 AND 2000000)
     OR (doors IS NOT NULL AND doors NOT BETWEEN 1 AND 7)
     OR (places IS NOT NULL AND places NOT BETWEEN 1 AND 9)
     OR (fiscal_power IS NOT NULL AND fiscal_power NOT BETWEEN 1 AND 200)
     OR (price_tnd IS NOT NULL AND (isnan(price_tnd) OR price_tnd < 0))
     OR coalesce(fuel_type NOT IN ('Petrol','Diesel','Gasoline','Hybrid','Electric','GPL','Unknown'), true)
     OR coalesce(gearbox_type NOT IN ('Manual','Automatic','Semi-Automatic','Electric','Unknown'), true)
     OR coalesce(global_status NOT IN ('Great','Good','Fair','Poor','Unknown'), true)
     OR coalesce(seller_type NOT IN ('Private','Dealer','Unknown'), true)
     OR negotiable IS NULL OR image_urls IS NULL OR scraped_at IS NULL) AS invalid
  FROM items)
SELECT seq, source, listing_id, sha256(source || '::' || listing_id) AS fingerprint
FROM checked WHERE NOT invalid
