"""Jobs over a folder of tables: reports, loads, exports and rewrites."""
