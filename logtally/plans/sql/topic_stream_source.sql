-- Every access record with the seven topic columns.
SELECT key, value, topic, partition, "offset", "timestamp", "timestampType" FROM access_records
