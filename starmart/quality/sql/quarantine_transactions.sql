SELECT * EXCLUDE (posted_at) FROM orphans
