-- uses: objects_of_{source}
-- The top-level members of the messages of {source}, each read as a text and as a number.
SELECT msg_offset, name, json_type(member) AS kind, member ->> '$' AS text,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (member ->> '$') IN ('NaN', 'Infinity', '-Infinity')
        THEN (member ->> '$')::DOUBLE END AS number
FROM (
    SELECT msg_offset, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS member
    FROM objects_of_{source}
)
