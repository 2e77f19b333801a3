WITH RECURSIVE members(feed, ds, field_path, content) AS (
    SELECT feed, ds, NULL::VARCHAR, item FROM payloads
    UNION ALL
    SELECT feed, ds, concat_ws('.', field_path, inside.key), inside.value
    FROM members, json_each(content) inside
    WHERE json_type(content) = 'OBJECT'
),
counted AS (
    SELECT feed, ds, field_path,
           CASE coalesce(json_type(content), 'NULL')
               WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fractional' WHEN 'BIGINT' THEN 'integer'
               WHEN 'UBIGINT' THEN 'integer' WHEN 'NULL' THEN 'null' ELSE lower(json_type(content)) END AS json_type,
           count(*) AS occurrences
    FROM members
    WHERE field_path IS NOT NULL
    GROUP BY ALL
)
SELECT *, ds > min(ds) OVER (PARTITION BY feed)
          AND ds = min(ds) OVER (PARTITION BY feed, field_path, json_type) AS is_new
FROM counted
