SELECT sha256(ds::VARCHAR || '|' || city_name) AS doc_id, row_id, ds, city_name, written_at, value, prediction
FROM archive
QUALIFY row_number() OVER (PARTITION BY ds, city_name ORDER BY written_at DESC, row_id DESC) = 1
