SELECT * EXCLUDE (newest) FROM clean_cells
