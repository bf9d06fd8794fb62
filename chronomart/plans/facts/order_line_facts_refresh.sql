SELECT * FROM keyed_lines
