-- Each distinct record whose text is one JSON object.
SELECT log_pos, op, doc
FROM (SELECT *, if(json_valid(doc_json), doc_json, NULL)::JSON AS doc FROM (SELECT DISTINCT * FROM order_documents))
WHERE json_type(doc) = 'OBJECT'
