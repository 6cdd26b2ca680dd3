-- The messages of {source}, with their text, and their document if that is one JSON object.
SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM {source})
