-- Vertex lines cut at the first comma into id and the verbatim rest.
SELECT split_part(value, ',', 1) AS id, substr(value, strpos(value, ',') + 1) AS name
FROM vertex_lines
