-- Distinct URLs per category and ten-minute slot (closed on the right).
SELECT category, make_timestamp(((epoch_us(article_written_at) + 599999999) // 600000000) * 600000000) AS slot_end, count(DISTINCT url) AS articles
FROM news WHERE article_written_at IS NOT NULL
GROUP BY category, slot_end
