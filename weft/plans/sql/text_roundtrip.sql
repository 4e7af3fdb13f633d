-- Every line verbatim.
SELECT value FROM matrix_lines
