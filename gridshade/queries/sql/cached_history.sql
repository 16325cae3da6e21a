-- uses: synced_cache
SELECT * EXCLUDE (cache_date), TIMESTAMPTZ '-infinity' AS loaded_at FROM synced_cache
