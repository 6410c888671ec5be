"""Default names and durations used by the jobs."""

from thermopeak.functions.times import DAY_MS, SECOND_MS

# Queue addresses and topics for input readings and output maxima.
SOURCE_ADDRESS = "temperature"
RESULT_ADDRESS = "max"
SOURCE_TOPIC = "kafka.temperature"
RESULT_TOPIC = "kafka.max"

# The topic job's single grouping key for all sensors, and its consumer group.
POOLED_KEY = "temp"
CONSUMER_GROUP = "max-service"

# The receiver's consumer group, and its format string for reporting a maximum.
RECEIVER_GROUP = "max-receiver"
REPORT_FORMAT = "Received max = %s °C"

# Window sizes. Consumers of the result topic expect windows of 5,000 seconds.
WINDOW_MS = 5 * SECOND_MS
TOPIC_WINDOW_MS = 5_000 * SECOND_MS

# Allowed lateness: how long a topic window accepts late records after it ends.
RETENTION_MS = DAY_MS

# Valid sensor range in degrees Celsius; the models ignore readings outside it.
PLAUSIBLE_RANGE = (-50, 150)
