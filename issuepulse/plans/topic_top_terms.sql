-- The five heaviest terms of each stored topic, weights rounded half to even.
SELECT category, topic, CAST(rank AS INTEGER) AS rank, term, weight, round_even(weight * 100, 0) / 100 AS rounded
FROM (SELECT *, row_number() OVER (PARTITION BY category, topic ORDER BY weight DESC, term) AS rank
      FROM topic_weights)
WHERE rank <= 5
