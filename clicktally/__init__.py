"""clicktally: web click analytics on Spark.

Turns raw access-log lines (from Kafka topics, recorded topic data or archived
log files) into typed click tables, counts clicks per day and content category
and per day, referring channel and category, and keeps those running totals
durable across batches, replays and restarts.
"""
