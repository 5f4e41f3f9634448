-- with: limit_lines
SELECT limit_id, liability_number, parent_code, child_code, serial FROM limit_lines
