-- uses: ev
WITH c AS (SELECT count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY person_id),
s AS (SELECT CAST(min(c) AS DOUBLE) AS lo, CAST(max(c) AS DOUBLE) AS hi FROM c),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, CAST(((c - CAST(lo AS BIGINT)) * 20) // CAST(hi - lo AS BIGINT) AS INTEGER) + 1) END AS bin FROM c, s),
bins AS (SELECT CAST(unnest(generate_series(1, 20)) AS INTEGER) AS bin)
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 20 AS lower, lo + bins.bin * (hi - lo) / 20 AS upper,
  (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS people
FROM bins, s
