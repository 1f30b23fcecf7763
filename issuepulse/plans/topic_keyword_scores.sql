-- Keyword scores from a stored topic-term table: hundredths of rounded weights
-- summed over the topics where the term is among the five heaviest; top 20.
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, topic ORDER BY weight DESC, term) AS r
                 FROM topic_weights)
  WHERE r <= 5
),
counts AS (
  SELECT category, term, CAST(sum(CAST(round_even(weight * 100, 0) AS BIGINT)) AS BIGINT) AS counts
  FROM best GROUP BY category, term
)
SELECT category, CAST(rank AS INTEGER) AS rank, term AS keyword, counts, counts / 100 AS score
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY counts DESC, term) AS rank FROM counts)
WHERE rank <= 20
