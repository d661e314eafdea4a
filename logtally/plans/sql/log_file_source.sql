-- Every distinct delivered log line.
SELECT DISTINCT path, line_no, line, modified FROM log_files
