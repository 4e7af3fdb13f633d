-- The columns lang and doc_id, in that order.
SELECT lang, doc_id FROM docs
