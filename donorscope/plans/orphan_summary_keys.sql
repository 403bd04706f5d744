-- Gift summary rows whose key has no constituent.
SELECT s.* FROM gift_summary s
WHERE NOT EXISTS (SELECT 1 FROM constituents c WHERE c.CONSTITUENT_ID = s.CONSTITUENT_ID)
