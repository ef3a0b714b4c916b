-- The stored pairs with no null and a finite score.
SELECT * REPLACE (similarity::DOUBLE AS similarity)
FROM stored_pairs
WHERE COLUMNS(*) IS NOT NULL AND isfinite(similarity)
