-- Consecutive 0-based ids in line order.
SELECT line_no, value, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS id
FROM matrix_lines
