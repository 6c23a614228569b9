-- Rows more than 7 days late, or stamped after arrival, with the delay in whole seconds.
WITH d AS (SELECT *, epoch_us(loaded_at) - epoch_us(rated_at) AS us FROM ratings WHERE rated_at IS NOT NULL)
SELECT user_id, item_id, rating, rated_at, loaded_at, trunc(us / 1000000)::BIGINT AS delay_seconds,
       CASE WHEN us > 604800000000::BIGINT THEN 'late' ELSE 'future' END AS kind
FROM d WHERE us > 604800000000::BIGINT OR us < 0
