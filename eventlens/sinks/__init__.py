"""Writers: versioned file tables, hourly landing, partition refresh, JDBC and Kafka."""
