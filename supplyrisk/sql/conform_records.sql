WITH conformed AS (
-- @conformed_feed
)
SELECT * FROM conformed
