SELECT generation, min(batch_second) AS first_second, max(batch_second) AS last_second,
    count(*) AS batches, sum(lines)::BIGINT AS requests, sum(lines) >= 5 AS retrained
FROM batch_generations
GROUP BY generation
