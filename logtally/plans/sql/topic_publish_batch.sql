-- Records published for the distinct delivered lines under the constant key.
SELECT encode('Key') AS key, encode(line) AS value
FROM (SELECT DISTINCT path, line_no, line FROM log_files)
