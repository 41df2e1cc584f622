-- @records_with_feed
SELECT * FROM scores
