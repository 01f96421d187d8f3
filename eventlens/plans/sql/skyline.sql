-- Points that no other point dominates or equals in both coordinates.
WITH p AS (SELECT * FROM points WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT point_id, x, y FROM p a
WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.point_id <> a.point_id AND b.x >= a.x AND b.y >= a.y)
