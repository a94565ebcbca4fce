-- Cubes with positive sides, one value per position and band, and only 16-bit unsigned values.
SELECT * FROM patch_cubes
WHERE height > 0 AND width > 0 AND len(pixels) = height::HUGEINT * width * 3
  AND list_count(pixels) = len(pixels) AND list_min(pixels) >= 0 AND list_max(pixels) <= 65535
